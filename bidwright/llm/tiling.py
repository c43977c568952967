"""Compare each cell's probes with its members, using bounded-size tiles to handle skewed cells."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.arrays import segment_sums, rebatch_by_group
from bidwright.llm.frames import repartition_by_key, store
from bidwright.operators.joins import LookupTable

# Approximate maximum number of rows on each side (members and probes) of a tile.
TILE_ROWS = 256

Tiles = list[tuple[slice, slice]]
Comparison = Callable[[pa.RecordBatch, Tiles], Iterator[pa.RecordBatch]]


class Tiling:
    """Salting plan that splits cells into tiles. Each row of `entries` has a `cell` key and an `is_probe` flag."""

    def __init__(self, entries: DataFrame) -> None:
        salt_counts = entries.groupBy("cell").agg(
            F.ceil(F.count_if(~F.col("is_probe")) / TILE_ROWS).alias("member_parts"),
            F.ceil(F.count_if("is_probe") / TILE_ROWS).alias("probe_parts"),
        )
        self._crowded = LookupTable(
            store(salt_counts.filter("member_parts > 1 OR probe_parts > 1")), "cell"
        )

    def compare(
        self, entries: DataFrame, row_id: str, compare_fn: Comparison, schema: str
    ) -> DataFrame:
        """Compare every probe with every member of its cell exactly once.

        `compare_fn` receives a batch of entries and a (member slice, probe slice) pair for each tile in it.
        """
        member_parts, probe_parts = (
            F.greatest(name, F.lit(1)) for name in ("member_parts", "probe_parts")
        )
        is_probe = F.col("is_probe")
        salt = F.pmod(
            F.xxhash64(row_id), F.when(is_probe, probe_parts).otherwise(member_parts)
        )
        other_salts = F.explode(
            F.sequence(
                F.lit(0), F.when(is_probe, member_parts).otherwise(probe_parts) - 1
            )
        )
        tile = F.when(is_probe, F.xxhash64("cell", salt, "other")).otherwise(
            F.xxhash64("cell", "other", salt)
        )
        replicated = self._crowded.join(entries, "left").withColumn(
            "other", other_salts
        )
        tiled = repartition_by_key(
            replicated.select(tile.alias("tile"), *entries.drop("cell").columns), "tile"
        )

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_group(batches, "tile"):
                probe_starts = offsets[1:] - segment_sums(
                    np.asarray(batch["is_probe"]), offsets
                )
                bounds = zip(pairwise(offsets.tolist()), probe_starts.tolist())
                tiles = [
                    (slice(start, mid), slice(mid, end))
                    for (start, end), mid in bounds
                    if start < mid < end
                ]
                if tiles:
                    yield from compare_fn(batch, tiles)

        return tiled.sortWithinPartitions("tile", "is_probe").mapInArrow(
            compare_tiles, schema
        )
