"""Pairwise comparison of two large DataFrames in tiles of bounded size."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from bidwright.operators.kernels import Comparison, PairRule, coalesce_batches

# Approximate maximum number of vectors from each side in a tile.
TILE_ROWS = 16_384


def pair_schema(rows: DataFrame, items: DataFrame, rule: PairRule) -> StructType:
    """Return the output schema of `rule.pairs` for the given inputs."""
    payload_fields = [
        field
        for field in (*rows.schema, *items.schema)
        if field.name not in ("vec", "cell", rule.skip)
    ]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in payload_fields]
    ).add("score", DoubleType())
    return schema.add("place", IntegerType()) if rule.best else schema


def score_in_tiles(rows: DataFrame, items: DataFrame, rule: PairRule) -> DataFrame:
    """Apply `rule` to vectors in the same `cell`. `rule.best` applies per tile, so the caller must re-rank."""
    return compare_in_tiles(
        rows, items, rule.pairs, pair_schema(rows, items, rule), TILE_ROWS
    ).drop("place")


def compare_in_tiles(
    rows: DataFrame,
    items: DataFrame,
    compare: Comparison,
    schema: StructType,
    tile_rows: int,
) -> DataFrame:
    """Run `compare` on the rows and items in the same `cell`. Cell IDs must be 0-based and low-cardinality.

    Oversized cells are split into a grid of tiles with about `tile_rows` rows per side, and each tile emits only
    the output of `compare`. Items are passed to `compare` sorted by their first column. Both inputs are read twice.
    """
    row_parts, item_parts = _parts_per_cell(rows, items, tile_rows)
    tiled_rows = _assign_to_tiles(rows, "row", row_parts, "item", item_parts)
    tiled_items = _assign_to_tiles(items, "item", item_parts, "row", row_parts)
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        left, right = (
            pa.RecordBatch.from_struct_array(tile[side].drop_null())
            for side in ("row", "item")
        )
        if left.num_rows and right.num_rows:
            for batch in coalesce_batches(
                compare(left, right.sort_by(right.schema.names[0]))
            ):
                yield batch.cast(arrow_schema)

    tiles = tiled_rows.unionByName(tiled_items, allowMissingColumns=True).groupBy(
        "cell", "row_part", "item_part"
    )
    return tiles.applyInArrow(compare_tile, schema)


def _parts_per_cell(rows: DataFrame, items: DataFrame, tile_rows: int) -> list[Column]:
    cells_by_side = rows.select("cell", F.lit(0).alias("side")).union(
        items.select("cell", F.lit(1))
    )
    oversized_cells = (
        cells_by_side.groupBy("side", "cell")
        .count()
        .where(F.col("count") > tile_rows)
        .collect()
    )
    part_counts = [
        [1] * (1 + max((cell for _, cell, _ in oversized_cells), default=0))
        for _ in range(2)
    ]
    for side, cell, count in oversized_cells:
        part_counts[side][cell] = ceil(count / tile_rows)
    return [
        F.expr(f"coalesce(get(array({', '.join(map(str, side))}), cell), 1)")
        for side in part_counts
    ]


def _assign_to_tiles(
    vectors: DataFrame,
    side: str,
    own_parts: Column,
    other_side: str,
    other_parts: Column,
) -> DataFrame:
    columns = [name for name in vectors.columns if name != "cell"]
    return vectors.select(
        "cell",
        F.pmod(F.hash(*columns), own_parts).alias(f"{side}_part"),
        F.explode(F.sequence(F.lit(0), other_parts - 1)).alias(f"{other_side}_part"),
        F.struct(*columns).alias(side),
    )
