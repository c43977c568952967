"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH with exact reranking."""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import (
    to_list_array,
    flatten_lists,
    concat_ranges,
    run_offsets,
)
from bidwright.llm.cross_polytope import CrossPolytopeHash
from bidwright.llm.frames import store
from bidwright.llm.tiling import Tiles, Tiling
from bidwright.operators.joins import LookupTable
from bidwright.operators.ranking import first_per_group, top_per_group

# Target average number of vectors per bucket. The actual average can be up to twice this.
BUCKET_ROWS = 64

# Each hash table needs its own copy of the vectors, so limit how many are shuffled at once to bound disk usage.
TABLES_PER_PASS = 3

_VECTORS_AT_ONCE, _QUERIES_AT_ONCE = 1024, 64

# Rounding tolerance for the matrix product, which is only used to select candidates.
_MARGIN = 1e-9

_PAIR_SCHEMA = "query_id long, vec_id long, score double"


class NeighbourIndex:
    """LSH index over `vectors` (`vec_id`, `embedding`).

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the first vector in array sort order. Shorter vectors are zero-padded.
    The same rules apply to queries. Other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, vectors: DataFrame, n_tables: int = 9, seed: int = 0) -> None:
        self._vectors = store(_filter_valid_vectors(vectors))
        self._n_tables = n_tables
        self._seed = seed

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        sample_queries: int = 256,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id` and cosine `score`.

        The query's own id is excluded, and ties go to the smaller id. Uses the fewest probes that reach `recall`
        against brute force on a sample of at most `sample_queries` queries. Queries with fewer than `k`
        candidates fall back to exact search.
        """
        queries = store(_filter_valid_vectors(queries))
        # Among identical vectors, only the first k + 1 can appear in any query's top k.
        members = _limit_duplicates(self._vectors, k + 1)
        combined = _union_members_and_queries(members, queries)
        n_members, dimensions = combined.selectExpr(
            "count_if(NOT is_probe)", "max(size(embedding))"
        ).first()
        bits = max((n_members // BUCKET_ROWS).bit_length() - 1, 1)
        hasher = CrossPolytopeHash(dimensions or 1, bits, self._n_tables, self._seed)
        sample = (
            queries.orderBy(F.xxhash64("vec_id", F.lit(self._seed)))
            .limit(sample_queries)
            .toArrow()
        )
        n_probes = _estimate_n_probes(hasher, members, sample, k, recall)

        hashed = store(
            _union_members_and_queries(
                _with_buckets(members, hasher, 1),
                _with_buckets(queries, hasher, n_probes),
            )
        )
        entries = hashed.withColumn("cell", F.explode("buckets")).drop("buckets")
        tiling, pass_results = Tiling(entries), []
        for start in range(0, self._n_tables, TABLES_PER_PASS):
            pass_entries = entries.filter(
                F.shiftright("cell", bits).between(start, start + TABLES_PER_PASS - 1)
            )
            pass_results.append(store(_score_candidates(tiling, pass_entries, k)))
        top_k = store(_rank_top_k(reduce(DataFrame.union, pass_results), k))

        complete_ids = top_k.filter(F.col("rank") == k).select("query_id")
        fallback_queries = store(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        return (
            top_k
            if fallback_queries.isEmpty()
            else top_k.join(complete_ids, "query_id", "semi").union(
                _exact_search(members, fallback_queries, k)
            )
        )

    def exact_search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the exact `k` nearest neighbours in the format of `search`. Blocked brute force, O(queries * vectors)."""
        return _exact_search(self._vectors, store(_filter_valid_vectors(queries)), k)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of pairs in `exact` that are also in `approximate`, or 1 if `exact` is empty."""
    joined = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return first_per_group(valid_vectors, ["vec_id"], ["embedding"])


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids for each distinct vector. Only ids and 64-bit hashes are sorted."""
    hashed = vectors.withColumn("digest", F.xxhash64("embedding"))
    ranked = top_per_group(
        hashed.select("digest", "vec_id"), ["digest"], ["vec_id"], max_copies
    )
    cutoffs = store(
        ranked.filter(F.col("place") == max_copies).selectExpr(
            "digest", "vec_id AS last_id"
        )
    )
    with_cutoffs = LookupTable(cutoffs, "digest").join(hashed, "left")
    return with_cutoffs.filter("last_id IS NULL OR vec_id <= last_id").select(
        vectors.columns
    )


def _union_members_and_queries(members: DataFrame, queries: DataFrame) -> DataFrame:
    return members.withColumn("is_probe", F.lit(False)).unionByName(
        queries.withColumn("is_probe", F.lit(True))
    )


def _score_candidates(tiling: Tiling, entries: DataFrame, k: int) -> DataFrame:
    return tiling.compare(entries, "vec_id", partial(_rerank, k), _PAIR_SCHEMA)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_per_group(distinct_pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _exact_search(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    entries = _union_members_and_queries(members, queries).withColumn("cell", F.lit(0))
    return _rank_top_k(_score_candidates(Tiling(entries), entries, k), k)


def _with_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalise_embeddings(embeddings)
        step = max(_VECTORS_AT_ONCE // n_probes, 1)
        buckets = np.concatenate(
            [
                hasher.buckets(unit_vectors[i : i + step], n_probes)
                for i in range(0, len(unit_vectors), step)
            ]
        )
        return to_list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
        )

    return vectors.withColumn("buckets", compute_buckets("embedding"))


def _ground_truth_neighbours(members: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded query sample, sending it to each task to avoid shuffling the vectors."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            combined = pa.concat_batches(
                [batch.cast(schema), *sample.cast(schema).to_batches()]
            )
            yield from _rerank(
                k, combined, [(slice(0, len(batch)), slice(len(batch), len(combined)))]
            )

    return top_per_group(
        members.mapInArrow(score_batches, _PAIR_SCHEMA),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )


def _estimate_n_probes(
    hasher: CrossPolytopeHash,
    members: DataFrame,
    sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the number of probes needed to reach `recall` on the sample. Collects k rows per sampled query."""
    true_pairs = (
        _ground_truth_neighbours(members, sample, k)
        .select("query_id", "vec_id")
        .collect()
        if len(sample)
        else []
    )
    if not true_pairs:
        return 1
    query_ids, vec_ids = zip(*true_pairs)

    def get_unit_vectors(table: pa.Table, ids: tuple[int, ...]) -> np.ndarray:
        sorted_table = table.sort_by("vec_id")
        return _normalise_embeddings(sorted_table["embedding"])[
            np.searchsorted(sorted_table["vec_id"], ids)
        ]

    neighbours = members.filter(F.col("vec_id").isin(*set(vec_ids))).toArrow()
    queries = get_unit_vectors(sample, query_ids)
    neighbour_buckets = hasher.buckets(get_unit_vectors(neighbours, vec_ids))
    depths = np.full(len(true_pairs), np.inf)
    max_probes = 4
    while (
        n_probes := np.sort(depths)[
            min(ceil(recall * len(true_pairs)), len(true_pairs)) - 1
        ]
    ) == np.inf:
        max_probes *= 4
        for chunk in np.array_split(
            pending := np.flatnonzero(depths == np.inf),
            ceil(len(pending) / _QUERIES_AT_ONCE),
        ):
            hits = (
                hasher.buckets(queries[chunk], max_probes) == neighbour_buckets[chunk]
            ).any(axis=1)
            depths[chunk] = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
    return int(n_probes)


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two. Preserves cosines and avoids overflow on squaring."""
    values, lengths = flatten_lists(embeddings)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_embeddings(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rerank(k: int, batch: pa.RecordBatch, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` within the batch. Pairs are scored individually so identical vectors tie exactly."""
    ids = np.asarray(batch["vec_id"])
    vectors = _rescale_embeddings(batch["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    candidates = []
    for members, probes in tiles:
        for start in range(probes.start, probes.stop, _QUERIES_AT_ONCE):
            chunk = slice(start, min(start + _QUERIES_AT_ONCE, probes.stop))
            approx_scores = np.where(
                ids[chunk, None] == ids[members],
                -np.inf,
                unit_vectors[chunk] @ unit_vectors[members].T,
            )
            kth = max(approx_scores.shape[1] - k, 0)
            query_idx, member_idx = np.nonzero(
                approx_scores
                > np.partition(approx_scores, kth, axis=1)[:, [kth]] - _MARGIN
            )
            query_idx = query_idx + start
            member_idx = member_idx + members.start
            scores = (vectors[query_idx] * vectors[member_idx]).sum(axis=1) / (
                norms[query_idx] * norms[member_idx]
            )
            candidates.append((ids[query_idx], ids[member_idx], scores))
    query_ids, vec_ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    offsets = run_offsets(query_ids[order])
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    yield pa.record_batch(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )
