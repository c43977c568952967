"""Exact substring deduplication using relative Lempel-Ziv parsing.

Parsing every document against every block of the corpus is quadratic, so blocks are keyed by content.
Each window of `min_words` words has an anchor (a minimizer): its short n-gram with the smallest hash.
Identical windows have identical anchors. Adjacent windows sharing an anchor form a passage, and an anchor's
passages form its reference block. Each document is parsed, passage by passage, against every block that
could contain a match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import (
    to_list_array,
    coverage_mask,
    flatten_lists,
    run_offsets,
    segment_sums,
    slice_batches,
)
from bidwright.llm.frames import (
    repartition_by_key,
    join_fields,
    apply_text_udf,
    store,
    with_struct_fields,
    working_tables,
)
from bidwright.llm.relative_lz import ReferenceBlock
from bidwright.llm.words import Words

# Anchors with more passages than this are hot keys. Their windows are assigned to blocks by window hash instead.
BLOCK_PASSAGES = 1024

# Per-task cache size for hot-anchor passages. Later copies are marked as duplicates without shuffling their text.
_MAX_CACHED_PASSAGES = 100_000

_ROWS_PER_BATCH = 20_000
_POSITION_MASK = np.uint64((1 << 32) - 1)
_MAX_DOC_ID = (1 << 63) - 1

_KEY_COLUMNS = ["doc", "variant"]
_SPAN_SCHEMA = "doc long, variant long, start long, end long"
_PASSAGE_SCHEMA = f"block long, {_SPAN_SCHEMA}, words binary"
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, keep_layout: bool = True
) -> DataFrame:
    """Remove from `text` every word in a window of `min_words` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then position. Windows are matched against the original input and
    compared word for word, not by hash. Adds `n_words` (before removal), `n_removed` and the removed `spans`
    as word indices. Remaining words keep their whitespace if `keep_layout` is set, and are otherwise joined
    by single spaces.

    Null text stays null and has no words. Null ids sort last. Duplicate rows count as one document and get
    the same result, and different texts with the same id are ordered by hash. Empty input returns no rows.
    Existing columns are preserved unless an output column has the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    text = F.col("text").cast("binary")
    keyed = docs.select(_document_key(), text.alias("text")).select("key.*", "text")
    candidates = (
        keyed.dropDuplicates(_KEY_COLUMNS)
        .join(_shared_anchors(keyed, min_words), _KEY_COLUMNS)
        .sortWithinPartitions(_KEY_COLUMNS)
    )
    passages = candidates.mapInArrow(
        partial(_emit_passages, min_words), _PASSAGE_SCHEMA
    )
    partitioned = repartition_by_key(passages, "block").sortWithinPartitions(
        "block", *_KEY_COLUMNS, "start"
    )
    spans = partitioned.mapInArrow(partial(_parse_blocks, min_words), _SPAN_SCHEMA)
    doc_spans = spans.groupBy(_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = join_fields(
        docs,
        _document_key(),
        store(doc_spans).selectExpr("struct(doc, variant) AS key", "spans"),
    )
    deduped = with_struct_fields(
        joined,
        apply_text_udf(
            _RESULT_SCHEMA, partial(_remove_spans, keep_layout), text, F.col("spans")
        ),
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


def _document_key() -> Column:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(doc.alias("doc"), F.xxhash64("text").alias("variant")).alias("key")


def _shared_anchors(keyed: DataFrame, min_words: int) -> DataFrame:
    """Return each document's `anchors` that occur more than once in the corpus, listing hot anchors in `crowded`."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            passages = _passages(Words(batch["text"]), min_words)
            yield batch.select(_KEY_COLUMNS).take(passages.text).append_column(
                "anchor", pa.array(passages.anchor)
            )

    with working_tables(keyed.sparkSession) as store_result:
        anchors = store(
            keyed.mapInArrow(extract_anchors, "doc long, variant long, anchor long")
        )
        shared = store(anchors.groupBy("anchor").count().filter("count > 1"))
        hot = F.when(F.col("count") > BLOCK_PASSAGES, F.col("anchor"))
        by_doc = anchors.join(shared, "anchor").groupBy(_KEY_COLUMNS)
        return store_result(
            by_doc.agg(
                F.collect_set("anchor").alias("anchors"),
                F.collect_set(hot).alias("crowded"),
            )
        )


class _Passages(NamedTuple):
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _passages(words: Words, min_words: int) -> _Passages:
    """Group windows into passages by anchor. Ties go to the leftmost n-gram, so a passage's windows are distinct."""
    anchor_words = max(2 * min_words // 5, 1)
    hashes = words.ngram_hashes(anchor_words)
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(words), dtype=np.uint64)
    width = 1
    n_candidates = min_words - anchor_words + 1
    while step := min(width, n_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    text_idx, starts = words.windows(min_words)
    anchor_pos = minimizers[starts] & _POSITION_MASK
    offsets = run_offsets(anchor_pos)
    first, last = offsets[:-1], offsets[1:] - 1
    return _Passages(
        text_idx[first],
        starts[first],
        starts[last] + min_words,
        hashes[anchor_pos[first]].view(np.int64),
    )


def _emit_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_occurrence: dict[bytes, tuple[int, int, int]] = {}

    def is_duplicate(passage: bytes, location: tuple[int, int, int]) -> bool:
        if len(first_occurrence) >= _MAX_CACHED_PASSAGES:
            first_occurrence.clear()
        first_occurrence[passage] = min(
            first_occurrence.get(passage, location), location
        )
        return first_occurrence[passage] < location

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = Words(batch["text"])
        passages = _passages(words, min_words)
        data = words.data.tobytes()
        is_shared = np.asarray(pc.is_in(passages.anchor, batch["anchors"].flatten()))
        idx, starts, ends, anchors = (column[is_shared] for column in passages)
        hot_anchors = set(flatten_lists(batch["crowded"])[0].tolist())
        window_hashes = (
            words.ngram_hashes(min_words).view(np.int64) if hot_anchors else None
        )
        docs = np.asarray(batch["doc"])[idx]
        variants = np.asarray(batch["variant"])[idx]
        bases = words.offsets[idx]
        byte_starts = words.starts[starts]
        byte_ends = words.ends[ends - 1]
        columns = (
            anchors,
            docs,
            variants,
            starts - bases,
            ends - bases,
            bases,
            byte_starts,
            byte_ends,
        )
        for anchor, doc, variant, start, end, base, left, right in zip(
            *(column.tolist() for column in columns)
        ):
            if anchor not in hot_anchors:
                yield anchor, doc, variant, start, end, data[left:right]
            elif is_duplicate(data[left:right], (doc, variant, start)):
                yield doc, doc, variant, start, end, None
            else:
                for pos in range(start, end - min_words + 1):
                    window = data[
                        words.starts[base + pos] : words.ends[
                            base + pos + min_words - 1
                        ]
                    ]
                    if is_duplicate(window, (doc, variant, pos)):
                        yield doc, doc, variant, pos, pos + min_words, None
                    else:
                        yield window_hashes[
                            base + pos
                        ], doc, variant, pos, pos + min_words, window

    return _to_record_batches(
        (row for batch in slice_batches(batches) for row in iter_rows(batch)),
        _PASSAGE_SCHEMA,
    )


def _parse_blocks(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each passage against earlier ones in its block. Null `words` marks a duplicate found before the shuffle."""

    def iter_spans() -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(np.asarray(column).tolist() for column in batch.columns))
        )
        for _, passages in groupby(rows, itemgetter(0)):
            reference = ReferenceBlock()
            for _, doc, variant, start, end, words in passages:
                if words is None:
                    yield doc, variant, start, end
                else:
                    for span_start, span_end in reference.duplicate_spans(
                        words, end - start, min_words
                    ):
                        yield doc, variant, start + span_start, start + span_end
                    reference.add(words)

    return _to_record_batches(iter_spans(), _SPAN_SCHEMA)


def _to_record_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    arrow_types = {"long": pa.int64(), "binary": pa.binary()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)


def _remove_spans(keep_layout: bool, texts: pa.Array, found: pa.Array) -> tuple:
    words = Words(texts)
    spans = found.flatten()
    bases = words.offsets[np.asarray(pc.list_parent_indices(found))]
    is_removed = coverage_mask(
        bases + np.asarray(spans.field("start")),
        bases + np.asarray(spans.field("end")),
        len(words),
    )
    word_to_text = np.repeat(np.arange(len(texts)), words.counts)
    runs = run_offsets(is_removed, word_to_text)
    starts, ends = (bounds[is_removed[runs[:-1]]] for bounds in (runs[:-1], runs[1:]))
    text_idx = word_to_text[starts]

    # Remove each span's trailing whitespace too, so the whitespace before it separates the surrounding words.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_offsets[text_idx + 1]
    )
    byte_bounds = np.stack([words.starts[starts], byte_ends], axis=1).ravel().tolist()
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    data = words.data.tobytes()
    deduped_texts = []
    for i, is_valid in enumerate(np.asarray(texts.is_valid())):
        removed_bounds = byte_bounds[2 * span_offsets[i] : 2 * span_offsets[i + 1]]
        bounds = [words.byte_offsets[i], *removed_bounds, words.byte_offsets[i + 1]]
        text = b"".join(
            data[left:right] for left, right in zip(bounds[::2], bounds[1::2])
        )
        deduped_texts.append(
            None if not is_valid else text if keep_layout else b" ".join(text.split())
        )
    merged = pa.StructArray.from_arrays(
        [bound - words.offsets[text_idx] for bound in (starts, ends)], ["start", "end"]
    )
    return (
        deduped_texts,
        words.counts,
        segment_sums(is_removed, words.offsets),
        to_list_array(merged, span_offsets),
    )
