"""Scalable cosine similarity scoring of vectors against a catalogue of products or ads."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bidwright.functions.vectors import is_nonzero
from bidwright.operators.cells import VoronoiCells, chord_distance
from bidwright.operators.kernels import (
    Comparison,
    PairRule,
    as_matrix,
    coalesce_batches,
    find_nearby_cells,
    nearest_pivot,
    normalise_rows,
)
from bidwright.operators.ranking import SCORE_DECIMALS, score_desc, top_per_group
from bidwright.operators.tiles import pair_schema, score_in_tiles
from bidwright.storage.scratch import materialize

# A catalogue is broadcast only if it is within both limits.
BROADCAST_ITEMS = 200_000
BROADCAST_BYTES = 64 << 20

# A user is an ad opportunity for a product if their affinity is strictly above this threshold.
EVENT_THRESHOLD = 0.90


class Catalogue:
    """Items to score against. The first column of `items` is the id used to break ties; `vec` is the vector.

    Methods take query rows with a `vec` column and return query-item pairs: the remaining columns of both
    sides, plus their cosine similarity as `score`. Zero vectors have no score.

    A catalogue within the broadcast limits is scored map-side, with one matrix multiplication per block of
    queries and no shuffle. A larger one is scored in tiles, and threshold searches only probe the cells
    near each query. In both cases, only the selected pairs are emitted as rows.
    """

    def __init__(self, items: DataFrame) -> None:
        self._id = items.columns[0]
        head = items.limit(BROADCAST_ITEMS + 1).toArrow()
        self._is_empty = not head.num_rows
        if head.num_rows <= BROADCAST_ITEMS and head.nbytes <= BROADCAST_BYTES:
            sorted_items = pa.RecordBatch.from_struct_array(
                head.sort_by(self._id).to_struct_array().combine_chunks()
            )
            self._items = items
            self._shared = items.sparkSession.sparkContext.broadcast(sorted_items)
        else:
            self._items = materialize(items)
            self._shared = None

    def score_all(self, queries: DataFrame) -> DataFrame:
        """Score every query-item pair. Zero vectors get null scores."""
        return self._pairs(queries, PairRule())

    def above(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return the pairs that score strictly above `threshold`."""
        return (
            self._pairs(queries, PairRule(above=threshold))
            if self._shared
            else self.nearby_above(queries, threshold, 1)
        )

    def scores_above(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return the pairs from `above` as one `scores` map per query, ordered by ascending item id.

        Queries must be unique on the columns other than `vec`.
        """
        passthrough = queries.drop("vec")
        if not self._shared:
            scores = F.map_from_entries(
                F.sort_array(F.collect_list(F.struct(self._id, "score")))
            )
            return (
                self.above(queries, threshold)
                .groupBy(passthrough.columns)
                .agg(scores.alias("scores"))
            )
        ids_type = ArrayType(self._items.schema[self._id].dataType)
        schema = (
            StructType(list(passthrough.schema))
            .add("ids", ids_type)
            .add("scores", ArrayType(DoubleType()))
        )
        score_lists = self._where_rows_are(
            queries, PairRule(above=threshold).lists, schema
        )
        return score_lists.select(
            *passthrough.columns, F.map_from_arrays("ids", "scores").alias("scores")
        )

    def below(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return the pairs that score strictly below `threshold`."""
        return self._pairs(queries, PairRule(below=threshold))

    def best_items(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        k: int,
        **options: float | bool | str,
    ) -> DataFrame:
        """Return the top `k` items per query, with their rank in `place`.

        `keys` identify a query, and `options` are passed to `PairRule`.
        """
        rule = PairRule(best=k, decimals=SCORE_DECIMALS, **options)
        if self._is_empty and rule.keep_unmatched:
            return queries.withColumn("place", F.lit(1)).to(
                pair_schema(queries, self._items, rule)
            )
        if self._shared:
            return self._pairs(queries, rule)
        pairs = (
            self.above(queries, rule.above)
            if options.keys() == {"above"}
            else self._pairs(queries, rule)
        )
        return top_per_group(pairs, keys, [score_desc(), self._id], k).filter(
            "score IS NOT NULL OR place = 1"
        )

    def best_rows(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` queries per item, with their rank in `place`.

        The first column of `queries` must be a unique id.
        """
        rule = PairRule(best=k, decimals=SCORE_DECIMALS)
        query_id = queries.columns[0]
        if self._shared:
            schema = pair_schema(self._items, queries, rule)
            pairs = self._where_rows_are(
                queries,
                lambda batch, items: rule.pairs(items, batch.sort_by(query_id)),
                schema,
            )
        else:
            pairs = score_in_tiles(
                _with_single_cell(self._items),
                _with_single_cell(materialize(queries)),
                rule,
            )
        return top_per_group(pairs, [self._id], [score_desc(), query_id], k)

    def nearby_above(
        self, queries: DataFrame, threshold: float, radius_factor: float
    ) -> DataFrame:
        """Like `above`, but score each query only against nearby catalogue cells.

        A `radius_factor` of 1 searches the full radius implied by the threshold and is exact. Smaller values
        are cheaper, but miss pairs that lie far across a cell boundary.
        """
        rule = PairRule(above=threshold)
        radius = radius_factor * chord_distance(threshold)
        queries = queries.filter(is_nonzero())
        items = self._items.filter(is_nonzero())
        cells = self._cells
        if not cells.count:
            return self._pairs(queries.limit(0), rule)
        if not self._shared:
            probes = materialize(cells.locate(queries, F.lit(radius))).withColumn(
                "cell", F.explode("cells")
            )
            return score_in_tiles(
                probes.drop("home", "cells"), cells.assign(items), rule
            )
        pivots = cells.pivots

        def score_nearby(
            batch: pa.RecordBatch, catalogue: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            item_cells = nearest_pivot(
                normalise_rows(as_matrix(catalogue["vec"])), pivots.value
            )
            _, (row_indices, cell_ids) = find_nearby_cells(
                normalise_rows(as_matrix(batch["vec"])),
                pivots.value,
                np.full(batch.num_rows, radius),
            )
            for cell in np.unique(cell_ids):
                yield from rule.pairs(
                    batch.take(row_indices[cell_ids == cell]),
                    catalogue.filter(item_cells == cell),
                )

        return self._where_rows_are(
            queries, score_nearby, pair_schema(queries, items, rule)
        )

    @cached_property
    def _cells(self) -> VoronoiCells:
        return VoronoiCells(self._items.filter(is_nonzero()))

    def _pairs(self, queries: DataFrame, rule: PairRule) -> DataFrame:
        if self._shared:
            return self._where_rows_are(
                queries, rule.pairs, pair_schema(queries, self._items, rule)
            )
        return score_in_tiles(
            _with_single_cell(materialize(queries)),
            _with_single_cell(self._items),
            rule,
        )

    def _where_rows_are(
        self, queries: DataFrame, scorer: Comparison, schema: StructType
    ) -> DataFrame:
        broadcast_items = self._shared

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return coalesce_batches(
                pairs
                for batch in batches
                for pairs in scorer(batch, broadcast_items.value)
            )

        return queries.mapInArrow(score_batches, schema)


def _with_single_cell(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cell", F.lit(0))
