"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one bounded tile at a time.

This module is pickled by value, so executors need NumPy and Arrow installed but not this package.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of scores computed per block, sized to fit in a CPU core's cache.
SCORES_PER_BLOCK = 1 << 17

# Floating-point tolerance for pruning bounds, which must never exclude a true match.
_MARGIN = 1e-7

Indices = tuple[np.ndarray, np.ndarray]
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a NumPy matrix."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_lengths(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled rows and their L2 norms (NaN for zero rows). Exact power-of-two scaling prevents overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1)
    return scaled, np.where(norms > 0, norms, np.nan)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled, norms = with_lengths(matrix)
    return scaled / norms[:, None]


def blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that split a score matrix into cache-sized blocks."""
    step = max(8, SCORES_PER_BLOCK // n_columns)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


@dataclass(frozen=True)
class PairRule:
    """Scoring and filtering options for (row, item) pairs.

    above, below: exclusive score thresholds. With no threshold and no `best`, all pairs are kept.
    best: number of top items to keep per row, with scores rounded to `decimals`; ties go to the smallest item ID.
    keep_unmatched: with `best`, emit one pair with a null item for each row that has no valid score.
    inner_product: score by inner product instead of cosine similarity.
    skip: name of a row column that lists the item IDs to exclude for that row.
    """

    above: float | None = None
    below: float | None = None
    best: int | None = None
    decimals: int = 9
    keep_unmatched: bool = False
    inner_product: bool = False
    skip: str | None = None

    def pairs(
        self, rows: pa.RecordBatch, items: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield matching pairs with both sides' columns except `vec`, then `score` and, with `best`, the rank `place`.

        The first column of `items` must be the item ID, and `items` must be sorted by it.
        """
        if not rows.num_rows or not items.num_rows:
            return
        prepare = (
            (lambda matrix: (matrix, np.ones(len(matrix))))
            if self.inner_product
            else with_lengths
        )
        (left, left_norms), (right, right_norms) = prepare(
            as_matrix(rows["vec"])
        ), prepare(as_matrix(items["vec"]))
        row_payload = rows.drop_columns(["vec", self.skip] if self.skip else ["vec"])
        item_payload = items.drop_columns(["vec"])
        for block in blocks(len(left), len(right)):
            scores = left[block] @ right.T
            scores /= left_norms[block, None] * right_norms
            if self.skip:
                scores[_listed(rows[self.skip][block], items.column(0))] = np.nan
            i, j = self._choose(scores)
            is_unscored = np.isnan(scores[i, j])
            item_indices = pa.array(
                j, mask=is_unscored if self.keep_unmatched else None
            )
            columns = {
                **_columns(row_payload[block].take(i)),
                **_columns(item_payload.take(item_indices)),
            }
            columns["score"] = pa.array(scores[i, j], mask=is_unscored)
            if self.best:
                columns["place"] = pa.array(_ranks_within_rows(i), pa.int32())
            yield pa.record_batch(columns)

    def lists(
        self, rows: pa.RecordBatch, items: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield matched rows with their columns except `vec`, followed by lists of item `ids` and `scores`."""
        indexed_rows = pa.record_batch(
            {"row": np.arange(rows.num_rows), "vec": rows["vec"]}
        )
        for pairs in self.pairs(indexed_rows, items):
            matched, starts = np.unique(pairs["row"], return_index=True)
            offsets = np.append(starts, pairs.num_rows).astype(np.int32)
            ids, scores = (
                pa.ListArray.from_arrays(offsets, column)
                for column in (pairs.column(1), pairs["score"])
            )
            yield rows.drop_columns("vec").take(matched).append_column(
                "ids", ids
            ).append_column("scores", scores)

    def _choose(self, scores: np.ndarray) -> Indices:
        if self.best:
            i, j = _top_k_per_row(
                np.nan_to_num(scores.round(self.decimals), copy=False, nan=-np.inf),
                self.best,
            )
            keep_mask = scores[i, j] > (-np.inf if self.above is None else self.above)
            keep_mask |= self.keep_unmatched & (_ranks_within_rows(i) == 1)
            return i[keep_mask], j[keep_mask]
        if self.above is not None:
            return _nonzero_indices(scores > self.above)
        if self.below is not None:
            return _nonzero_indices(scores < self.below)
        return np.divmod(np.arange(scores.size), scores.shape[1])


def find_nearby_cells(
    points: np.ndarray, pivots: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, Indices]:
    """Return each unit vector's nearest pivot and the (point, pivot) pairs whose cell may be within `radius`.

    A pivot's Voronoi cell lies beyond the bisecting hyperplane between that pivot and the point's nearest
    pivot, so the cell can be pruned if the hyperplane is outside the radius.
    """
    assignments = []
    point_indices = []
    cell_indices = []
    for block in blocks(len(points), len(pivots)):
        similarity = points[block] @ pivots.T
        nearest = similarity.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[nearest] @ pivots.T, 0))
        i, j = _nonzero_indices(
            similarity.max(axis=1, keepdims=True) - similarity
            <= radius[block, None] * pivot_distances + _MARGIN
        )
        assignments.append(nearest)
        point_indices.append(i + block.start)
        cell_indices.append(j)
    return np.concatenate(assignments), (
        np.concatenate(point_indices),
        np.concatenate(cell_indices),
    )


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of the nearest pivot for each unit vector."""
    return np.concatenate(
        [
            (points[block] @ pivots.T).argmax(axis=1)
            for block in blocks(len(points), len(pivots))
        ]
    )


def is_k_nearest(users: pa.Array, distances: pa.Array, k: int) -> np.ndarray:
    """Return a mask that selects each user's `k` smallest `distances`, including ties."""
    user_codes = users.dictionary_encode(null_encoding="encode").indices.to_numpy()
    values = np.nan_to_num(distances.fill_null(-np.inf).to_numpy(), nan=np.inf)
    counts = np.bincount(user_codes)
    by_distance = np.argsort(values)
    order = by_distance[
        np.argsort(
            user_codes[by_distance].astype(np.min_scalar_type(len(counts))),
            kind="stable",
        )
    ]
    kth_distance = values[order[np.cumsum(counts) - counts + np.minimum(counts, k) - 1]]
    return values <= kth_distance[user_codes]


def sum_word_vectors(
    texts: pa.Array, vocabulary: pa.Array, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sum and the count of in-vocabulary words for each tokenised text."""
    text_indices, word_indices = _listed(texts, vocabulary)
    sums = [
        np.bincount(text_indices, component[word_indices], len(texts))
        for component in vectors.T
    ]
    return np.stack(sums, axis=1, dtype=float), np.bincount(
        text_indices, minlength=len(texts)
    )


def first_unblocked(
    cap: int, auctions: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each `ranking` to its first product that has not won for the user in the last `cap` microseconds.

    Auctions must be grouped by `uid` and in arrival order. Those with every product frequency-capped are dropped.
    """
    current_uid, capped_until = None, {}
    for batch in auctions:
        candidates = batch["ranking"].values
        offsets = batch["ranking"].offsets.to_numpy().tolist()
        users, times, products = (
            batch["uid"],
            batch["arrived"].cast(pa.int64()),
            candidates.field("pid"),
        )
        users, times, products = (
            np.asarray(column).tolist() for column in (users, times, products)
        )
        winner_indices = []
        for uid, now, start, end in zip(users, times, offsets, offsets[1:]):
            if uid != current_uid:
                current_uid, capped_until = uid, {}
            for i in range(start, end):
                if capped_until.get(products[i], now) <= now:
                    capped_until[products[i]] = now + cap
                    winner_indices.append(i)
                    break
        if winner_indices:
            winners = pa.ListArray.from_arrays(
                np.arange(len(winner_indices) + 1, dtype=np.int32),
                candidates.take(winner_indices),
            )
            filled_auctions = batch.drop_columns("ranking").take(
                np.searchsorted(offsets, winner_indices, "right") - 1
            )
            yield filled_auctions.append_column("ranking", winners)


class Timeline(NamedTuple):
    """An as-of lookup index of value changes. Each (key, time) pair is encoded as one integer for binary search."""

    keys: pa.Array
    times: np.ndarray
    codes: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, changes: pa.Table) -> "Timeline":
        """Build a timeline from a table of key, time and value columns."""
        keys, times, values = changes.sort_by(
            [(name, "ascending") for name in changes.schema.names]
        ).columns
        keys = keys.combine_chunks().dictionary_encode()
        times, time_indices = np.unique(times.cast(pa.int64()), return_inverse=True)
        codes = keys.indices.to_numpy().astype(np.int64) * len(times) + time_indices
        return cls(keys.dictionary, times, codes, values.combine_chunks())

    def at(self, keys: pa.Array, times: pa.Array) -> pa.Array:
        """Return each key's latest value at or before the corresponding time, or null if there is none."""
        key_codes = pc.index_in(keys, self.keys).fill_null(-1).to_numpy().astype(
            np.int64
        ) * len(self.times)
        time_offsets = np.searchsorted(self.times, times.cast(pa.int64()), "right")
        latest = np.searchsorted(self.codes, key_codes + time_offsets) - 1
        is_missing = (latest < 0) | (self.codes[latest] < key_codes)
        return self.values.take(pa.array(latest, mask=is_missing))


def select_top_candidates(events: pa.RecordBatch, prices: Timeline) -> pa.RecordBatch:
    """Return a row per candidate whose `score` * `bid_price` is positive and within tolerance of its event's maximum."""
    event_indices = pc.list_parent_indices(events["candidates"]).to_numpy()
    candidates = pc.list_flatten(events["candidates"])
    bids = pa.RecordBatch.from_struct_array(candidates)
    bids = bids.append_column(
        "bid_price", prices.at(bids["pid"], events["ts"].take(event_indices))
    )
    weighted_bids = (
        pc.multiply(bids["score"], bids["bid_price"]).fill_null(0).to_numpy()
    )
    max_per_event = np.zeros(events.num_rows)
    np.maximum.at(max_per_event, event_indices, weighted_bids)
    top_indices = np.flatnonzero(
        (weighted_bids > 0)
        & (weighted_bids >= max_per_event[event_indices] * (1 - _MARGIN) - _MARGIN)
    )
    event_payload = events.drop_columns("candidates").take(event_indices[top_indices])
    return pa.record_batch(
        {**_columns(event_payload), **_columns(bids.take(top_indices))}
    )


def component_minima(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges (`a`, `b`) with 0-based IDs."""
    parent = np.arange(n_nodes)
    while (needs_merge := parent[a] != parent[b]).any():
        a = parent[a[needs_merge]]
        b = parent[b[needs_merge]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int = 50_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `n_rows` rows."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= n_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _top_k_per_row(scores: np.ndarray, k: int) -> Indices:
    if k == 1:
        return np.arange(len(scores)), scores.argmax(axis=1)
    kth = max(scores.shape[1] - k, 0)
    i, j = _nonzero_indices(scores >= np.partition(scores, kth, axis=1)[:, kth, None])
    order = np.lexsort((j, -scores[i, j], i))[_ranks_within_rows(i) <= k]
    return i[order], j[order]


def _ranks_within_rows(sorted_rows: np.ndarray) -> np.ndarray:
    return np.arange(1, len(sorted_rows) + 1) - np.searchsorted(
        sorted_rows, sorted_rows
    )


def _nonzero_indices(mask: np.ndarray) -> Indices:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _listed(lists: pa.Array, ids: pa.Array) -> Indices:
    positions = pc.index_in(pc.list_flatten(lists), ids)
    return (
        pc.list_parent_indices(lists).filter(positions.is_valid()).to_numpy(),
        positions.drop_null().to_numpy(),
    )


def _columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))
