"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Each text's shared shingles are hashed into buckets to form a count vector. An R-tree prunes pairs using the sum
of element-wise minima as an upper bound on overlap, and the remaining candidates are verified on their shingles.

A single global tree could not be built or searched in parallel, so there is one per *cell* (blocking key). Prefix
filtering assigns each text to the cells of its rarest shingles, such that any two similar texts share a cell.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from bidwright.llm.count_rtree import CountRTree, is_similar
from bidwright.llm.frames import join_fields, spare_name, store
from bidwright.llm.shingles import shared_shingles
from bidwright.llm.tiling import Tiles, Tiling
from bidwright.llm.words import WORD_PATTERN
from bidwright.operators.graph import to_bidirectional_edges, connected_components

HASH_GROUPS = 64

_PROBES_PER_BATCH = 64
_POINT_SCHEMA = "counts array<int>, cells array<long>"


class JaccardJoin:
    """Find links in `docs` (`doc_id`, `text`): pairs whose shingle sets have Jaccard similarity of at least `percent`.

    A shingle set holds a text's distinct n-grams of `shingle_words` words, with ASCII letters lowercased; a shorter
    text is a single shingle. Shingles are compared by 64-bit hash. A text that is null or has no words has an empty
    set and no links. Exact duplicates are processed as one text, regardless of their number. Rows with the same id
    are separate documents, null ids sort last, and empty input returns no rows.
    Texts are not truncated. Other columns are preserved unless an output column has the same name.
    """

    def __init__(
        self, docs: DataFrame, percent: int = 80, shingle_words: int = 5
    ) -> None:
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must lie in 1 to 100, and shingle_words must be positive"
            )
        self._docs, self._percent = docs, percent
        distinct_texts = docs.groupBy(_text_digest().alias("digest")).agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_docs"),
            F.expr("binary(first(text)) AS text"),
        )
        node = F.monotonically_increasing_id() + 1
        self._texts = store(
            distinct_texts.withColumns({"node": node, "n_bytes": F.length("text")})
        )
        self._sizes, bundles = shared_shingles(self._texts, shingle_words)

        rarest_first = F.sort_array(
            F.collect_list(F.struct("frequency", "bundle", "weight"))
        )
        sets = bundles.groupBy("node").agg(
            rarest_first.alias("bundles"), F.sum("weight").alias("shared")
        )
        sets = sets.join(self._sizes, "node").filter(
            100 * F.col("shared") >= percent * F.col("size")
        )

        @F.arrow_udf(_POINT_SCHEMA)
        def build_point(bundles: pa.Array, sizes: pa.Array) -> pa.Array:
            return _build_points(bundles, np.asarray(sizes), percent)

        self._sets = store(
            sets.withColumn("point", build_point("bundles", "size")).select(
                *sets.columns, "point.*"
            )
        )
        self._entries = self._sets.select(
            F.explode("cells").alias("cell"), "node", "size", "shared"
        )

    def groups(self) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in each document's connected component."""
        clusters = self._classes.select(
            "digest", "n_shingles", F.col("leader.first_id").alias("component_id")
        )
        grouped = join_fields(self._docs, _text_digest(), clusters, "inner")
        return grouped.withColumn(
            "component_id", F.expr("if(n_shingles > 0, component_id, doc_id)")
        )

    def representatives(self) -> DataFrame:
        """Return each group's smallest-id row, unchanged. Rows without words are only deduplicated by id and text."""
        key = spare_name("key")
        keep_col = spare_name("wanted")
        canonical = self._classes.filter("n_shingles > 0 AND digest = leader.digest")
        canonical = canonical.selectExpr(
            "struct(digest, leader.first_id AS doc_id) AS key", f"true AS {keep_col}"
        )
        df = self._docs.withColumn(
            key, F.struct(_text_digest().alias("digest"), "doc_id")
        ).dropDuplicates([key])
        has_no_words = ~F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
        return (
            join_fields(df, F.col(key), canonical)
            .filter(F.col(keep_col).isNotNull() | has_no_words)
            .drop(key, keep_col)
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct texts once: their smallest ids (`doc_id`, `other_id`) and `similarity`.

        Unlike `groups`, this and `link_counts` are quadratic in the size of a near-duplicate group.
        """
        links = self._all_links
        for side, id_col in (("a", "doc_id"), ("b", "other_id")):
            links = links.join(
                self._texts.select(
                    F.col("node").alias(side), F.col("first_id").alias(id_col)
                ),
                side,
            )
        return links.select("doc_id", "other_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Add `n_links`, the number of other rows linked to each document, including exact duplicates."""
        texts = self._texts.select("node", "digest", "n_docs").join(self._sizes, "node")
        edges = to_bidirectional_edges(self._all_links, "a", "b").join(
            texts.select(F.col("node").alias("dst"), "n_docs"), "dst"
        )
        near_counts = edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("n_docs").alias("n_near")
        )
        counts = texts.join(near_counts, "node", "left").selectExpr(
            "digest", "n_docs - 1 + coalesce(n_near, 0) AS n_links"
        )
        return join_fields(self._docs, _text_digest(), counts).withColumn(
            "n_links", F.coalesce("n_links", F.lit(0))
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        members = self._entries.select("cell", "node", F.col("node").alias("component"))
        return self._links(members, members)

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per `digest`, with its `n_shingles` and its group's canonical text (`leader`)."""
        texts = self._texts.select("node", "digest", "first_id").join(
            self._sizes, "node", "left"
        )
        texts = texts.join(self._components(), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        sort_key = F.struct(
            F.col("first_id").isNull().alias("has_no_id"), "first_id", "digest"
        )
        clusters = texts.groupBy("component").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("n_texts")
        )
        with_canonical = texts.join(
            store(clusters.filter("n_texts > 1")), "component", "left"
        )
        canonical = F.coalesce("leader", sort_key).alias("leader")
        return with_canonical.select(
            "digest", F.coalesce("size", F.lit(0)).alias("n_shingles"), canonical
        )

    def _components(self) -> DataFrame:
        """Compute the connected components without enumerating all pairs within them.

        The first pass probes each tree with one central text, which connects large near-duplicate groups in
        linear time. The second probes it with all its texts outside its largest component, which finds the
        remaining links that could merge components.
        """
        centrality = F.struct(F.col("shared") / F.col("size"), "node")
        centres = self._entries.groupBy("cell").agg(
            F.max_by("node", centrality).alias("node")
        )
        singleton_cols = ["cell", "node", F.col("node").alias("component")]
        components = connected_components(
            self._links(
                self._entries.select(singleton_cols), centres.select(singleton_cols)
            )
        )

        entries = self._entries.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        component_stats = entries.groupBy("cell", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        cell_stats = component_stats.groupBy("cell").agg(
            F.max_by("component", "n").alias("largest"),
            F.min("size").alias("smallest"),
            F.count("*").alias("n_parts"),
        )
        unresolved = entries.join(store(cell_stats.filter("n_parts > 1")), "cell")
        members = store(
            unresolved.filter(
                is_similar(
                    F.col("shared"), F.col("size"), F.col("smallest"), self._percent
                )
            )
        )
        probes = members.filter("component != largest")
        if probes.isEmpty() or (new_links := self._links(members, probes)).isEmpty():
            return components
        return connected_components(
            components.selectExpr("node AS a", "component AS b").union(
                new_links.select("a", "b")
            )
        )

    def _links(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Find links (`a`, `b`) between probes and members in the same `cell` but a different `component`."""
        columns = ["cell", "node", "component"]
        entries = members.selectExpr(*columns, "false AS is_probe").union(
            probes.selectExpr(*columns, "true")
        )
        points = entries.join(self._sets.select("node", "size", "counts"), "node")
        search = partial(_search_trees, self._percent)
        pairs = (
            Tiling(entries).compare(points, "node", search, "a long, b long").distinct()
        )
        for side in "ab":
            side_sets = self._sets.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"bundles AS bundles_{side}"
            )
            pairs = pairs.join(side_sets, side)
        return store(
            pairs.mapInArrow(
                partial(_verify_candidates, self._percent),
                "a long, b long, similarity double",
            )
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _fields(bundles: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened bundle ids and weights of a list column, and the length of each list."""
    flat = bundles.flatten()
    return (
        np.asarray(flat.field("bundle")),
        np.asarray(flat.field("weight")),
        np.asarray(pc.list_value_length(bundles)),
    )


def _build_points(bundles: pa.Array, sizes: np.ndarray, percent: int) -> pa.Array:
    """Build count vectors and cells. Shingles are bucketed by bundle hash to separate texts with different passages."""
    ids, weights, lengths = _fields(bundles)
    offsets = lengths_to_offsets(lengths)
    row_idx = np.repeat(np.arange(len(sizes)), lengths)
    counts = np.bincount(
        row_idx * HASH_GROUPS + ids % HASH_GROUPS, weights, len(sizes) * HASH_GROUPS
    ).astype(np.int32)
    # Prefix filter: the total weight from two linked texts' rarest shared bundle onward is at least their overlap.
    cum_weights = lengths_to_offsets(weights)
    in_prefix = (
        100 * (cum_weights[offsets[1:]][row_idx] - cum_weights[:-1])
        >= percent * sizes[row_idx]
    )
    cells = to_list_array(
        ids[in_prefix], lengths_to_offsets(segment_sums(in_prefix, offsets))
    )
    points = to_list_array(counts, np.arange(len(sizes) + 1) * HASH_GROUPS)
    return pa.StructArray.from_arrays([points, cells], ["counts", "cells"])


def _search_trees(
    percent: int, batch: pa.RecordBatch, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    nodes, components, sizes = (
        np.asarray(batch[name]) for name in ("node", "component", "size")
    )
    points = np.asarray(batch["counts"].flatten()).reshape(-1, HASH_GROUPS)
    candidates = []
    for members, probes in tiles:
        tree = CountRTree(points[members], sizes[members])
        for start in range(probes.start, probes.stop, _PROBES_PER_BATCH):
            chunk = slice(start, min(start + _PROBES_PER_BATCH, probes.stop))
            probe_idx, member_idx = tree.search(points[chunk], sizes[chunk], percent)
            candidates.append(
                (
                    probe_idx.astype(np.int32) + start,
                    member_idx.astype(np.int32) + members.start,
                )
            )
    a, b = map(np.concatenate, zip(*candidates))
    is_cross_component = components[a] != components[b]
    a = nodes[a[is_cross_component]]
    b = nodes[b[is_cross_component]]
    yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _verify_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (ids_a, weights, lengths_a), (ids_b, _, lengths_b) = _fields(
            batch["bundles_a"]
        ), _fields(batch["bundles_b"])
        overlaps = np.zeros(batch.num_rows, np.int64)
        for row, (a, b) in enumerate(
            zip(
                pairwise(lengths_to_offsets(lengths_a)),
                pairwise(lengths_to_offsets(lengths_b)),
            )
        ):
            _, common, _ = np.intersect1d(
                ids_a[slice(*a)],
                ids_b[slice(*b)],
                assume_unique=True,
                return_indices=True,
            )
            overlaps[row] = weights[a[0] + common].sum()
        size_a = np.asarray(batch["size_a"])
        size_b = np.asarray(batch["size_b"])
        scored = batch.select(["a", "b"]).append_column(
            "similarity", pa.array(overlaps / (size_a + size_b - overlaps))
        )
        yield scored.filter(is_similar(overlaps, size_a, size_b, percent))
