"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Texts are worked on in slices of about this size, whose temporary arrays fit the cache of a core.
SLICE_BYTES = 256 << 10

# For fewer integers than this, the frames of the compressor cost more room and time than they save.
MIN_PACKED_LENGTH = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each segment of `values`. Unlike `reduceat`, this gives 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the length of each list. A null list is empty."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0)
    )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """A bucket for each unsigned 64-bit hash, such that sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, so that small ones take little room in a shuffle.

    The length is padded to an odd one, which tells the result from plain 64-bit integers.
    """
    values = values.astype(np.uint64, copy=False)
    narrow = values.astype(np.min_scalar_type(values.max(initial=0)).newbyteorder("<"))
    planes = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    frames = [zstandard.compress(plane.tobytes(), 1) for plane in planes]
    packed = np.array([len(frames), *map(len, frames)], "<u4").tobytes() + b"".join(
        frames
    )
    return packed.ljust(len(packed) | 1)


def unpack(packed: bytes) -> np.ndarray:
    """The inverse of `pack`, as signed 64-bit integers with the same bits."""
    n_planes = packed[0]
    edges = (
        4 + 4 * n_planes + lengths_to_offsets(np.frombuffer(packed, "<u4", n_planes, 4))
    ).tolist()
    planes = [
        np.frombuffer(zstandard.decompress(packed[start:end]), np.uint8)
        for start, end in pairwise(edges)
    ]
    return np.stack(planes, axis=1).view(f"<u{n_planes}").ravel().astype(np.int64)


def pack_ascending(values: np.ndarray) -> bytes:
    """`pack` for ascending integers, of which only the gaps are kept."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """The inverse of `pack_ascending`."""
    return np.cumsum(unpack(packed))


def pack_segments(
    values: np.ndarray, offsets: np.ndarray, how: Callable[[np.ndarray], bytes] = pack
) -> pa.Array:
    """One array per segment of `values`: packed, or as plain 64-bit integers if it is short.

    The larger the corpus, the more receivers a block has and the less it sends to each. Leaving short
    segments plain bounds the cost per integer, down to one integer per row.
    """
    plain = values.astype("<u8").tobytes()
    spans = pairwise(offsets.tolist())
    rows = [
        (
            how(values[start:end])
            if end - start >= MIN_PACKED_LENGTH
            else plain[8 * start : 8 * end]
        )
        for start, end in spans
    ]
    return pa.array(rows, pa.binary())


def unpack_segments(
    column: pa.Array, how: Callable[[bytes], np.ndarray] = unpack
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `pack_each`: the values, and the offsets of the segments."""
    rows = [
        how(row).astype("<i8", copy=False).view(np.uint8) if len(row) % 2 else row
        for row in column.to_pylist()
    ]
    return (
        np.frombuffer(bytearray().join(rows), "<i8"),
        lengths_to_offsets(list(map(len, rows))) // 8,
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts into runs of whole texts, each within `max_bytes` plus one text."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[:-1]
    edges = run_offsets(starts // max_bytes).tolist()
    return map(slice, edges, edges[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their column `text`."""
    return (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], max_bytes)
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as dictionaries, converted one at a time because each may be large."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by the number `key` so that no group is torn; each comes with its groups' offsets.

    This serves many small groups at a fraction of the cost of one `applyInArrow` call each.
    """
    held = None
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        offsets = run_offsets(np.asarray(batch[key]))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        held = batch[offsets[-2] :] if batch.num_rows else None
    if held is not None:
        yield held, np.array([0, held.num_rows])
