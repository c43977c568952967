"""Graph algorithms implemented as joins and aggregations over an edge list."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.operators.joins import (
    LookupTable,
    find_hot_keys,
    can_broadcast,
    salted_join,
)
from bidwright.operators.kernels import component_minima, coalesce_batches
from bidwright.storage.scratch import materialize

# Fraction of a node's probability mass that is propagated in each random walk step.
DAMPING = 0.85

# Checkpoint interval. Limits both the query plan size and the recomputation after an executor failure.
STEPS_PER_CHECKPOINT = 5

# Number of edges that a task contracts per batch.
LINKS_PER_CONTRACTION = 1_000_000


class DirectedEdges:
    """Materialized directed edges (`src`, `dst`, `weight`) for iterative message passing.

    Edges are partitioned by `dst`, so each iteration does most of its aggregation before the shuffle.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._arcs = materialize(
            edges.select("src", "dst", "weight").hint("rebalance", "dst")
        )
        sources = self._arcs.select("src").distinct()
        source_stats = sources.agg(
            F.count("src"), F.coalesce(F.sum(F.octet_length("src")), F.lit(0))
        )
        self._n_sources, self._name_bytes = source_stats.collect()[0]

    def weight_into(self) -> DataFrame:
        """Return the total incoming edge `weight` for each `node`."""
        return self._arcs.groupBy(F.col("dst").alias("node")).agg(
            F.sum("weight").alias("weight")
        )

    def carry(self, values: DataFrame) -> DataFrame:
        """Return the weighted sum of each value column over the in-neighbours of each `node`.

        `values` must have no more rows than there are source nodes. If that bound is small enough, `values`
        is broadcast to avoid shuffling the edges. Otherwise a shuffle join is used, with hot source keys salted.
        """
        src_values = values.withColumnRenamed("node", "src")
        if can_broadcast(self._name_bytes + self._n_sources * 24 * len(values.columns)):
            messages = self._arcs.join(F.broadcast(src_values), "src")
        else:
            messages = salted_join(self._arcs, src_values, ["src"], self._hubs)
        weighted_sums = [
            F.expr(f"sum(weight * {name}) AS {name}")
            for name in values.columns
            if name != "node"
        ]
        return messages.groupBy(F.col("dst").alias("node")).agg(*weighted_sums)

    @cached_property
    def _hubs(self) -> DataFrame | None:
        return find_hot_keys(self._arcs, ["src"])


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply `step` a fixed number of times, checkpointing periodically to truncate the lineage."""
    for iteration in range(n_iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
        state = step(state)
    return state


def to_bidirectional_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Expand each undirected edge into two directed edges (`src`, `dst`), preserving other columns."""
    endpoints = F.expr(
        f"inline(array(struct({a} AS src, {b} AS dst), struct({b} AS src, {a} AS dst)))"
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in (a, b))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the representative node of its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the lowest-hash node that it is known to be connected to, shrinking the graph by a constant factor
    regardless of its diameter. Tasks contract their edges locally first, which avoids shuffling every edge
    of a dense cluster and completes the computation once the graph fits in a single batch.
    """
    labels = None
    for iteration in count():
        star_edges = materialize(_contract(edges, iteration))
        n_batches = ceil(star_edges.count() / LINKS_PER_CONTRACTION)
        star_edges = materialize(
            _contract(star_edges.coalesce(max(n_batches, 1)), iteration)
        )
        if n_batches <= 1:
            roots = star_edges.toDF("node", "component")
            return roots if labels is None else _relabel(labels, "component", roots)
        root_hash = F.xxhash64("b", F.lit(iteration))
        merged = materialize(
            star_edges.groupBy(F.col("a").alias("node")).agg(
                F.min_by("b", root_hash).alias("component"),
                (F.min("b") != F.max("b")).alias("is_torn"),
            )
        )
        roots = merged.drop("is_torn")
        labels = roots if labels is None else _relabel(labels, "component", roots)
        if merged.filter("is_torn").isEmpty():
            return labels
        labels = materialize(labels)
        edges = (
            _relabel(_relabel(star_edges, "a", roots), "b", roots)
            .filter("a != b")
            .distinct()
        )


def _contract(edges: DataFrame, number: int) -> DataFrame:
    """Contract each batch to one edge from every node `a` to its local component root `b`. `number` seeds the hash."""
    batch_size = LINKS_PER_CONTRACTION

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, batch_size):
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices.to_numpy()] = np.concatenate(
                [batch["lot_a"], batch["lot_b"]]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {"a": nodes, "b": nodes.take(component_minima(a, b, len(nodes)))}
            )

    hash_columns = [
        F.xxhash64(endpoint, F.lit(number)).alias(f"lot_{endpoint}")
        for endpoint in "ab"
    ]
    return edges.select("a", "b", *hash_columns).mapInArrow(
        contract_partition, edges.select("a", "b").schema
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = LookupTable(
        roots.select(F.col("node").alias(column), F.col("component").alias("leader")),
        column,
    )
    return (
        lookup.join(df, "left")
        .withColumn(column, F.coalesce("leader", column))
        .select(*df.columns)
    )
