"""Partition the unit sphere into Voronoi cells around pivots, so that only nearby vectors are compared."""

from collections.abc import Iterator
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from bidwright.functions.vectors import DIMENSIONS
from bidwright.operators.joins import BROADCAST_BYTES
from bidwright.operators.kernels import (
    as_matrix,
    find_nearby_cells,
    nearest_pivot,
    normalise_rows,
)

# The pivots must fit in a broadcast. With sqrt(n) pivots, this limit is only reached beyond 7e11 points.
MAX_CELLS = BROADCAST_BYTES // (8 * DIMENSIONS)

# Points sampled per cell to refine the pivots, up to a total of `_REFINEMENT_SAMPLE_SIZE`.
_SAMPLE_PER_CELL = 8
_REFINEMENT_SAMPLE_SIZE = 1 << 17
_KMEANS_ITERATIONS = 3


def chord_distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return sqrt(max(2 - 2 * cosine, 0))


class VoronoiCells:
    """Voronoi cells fitted to the density of the non-zero vectors in `points`: about sqrt(n) cells for n points.

    Pivots are fitted on a bounded sample selected by hashing the first column, so they are deterministic
    across runs. They affect the cost of a search, but never the results of an exact search.
    """

    def __init__(self, points: DataFrame) -> None:
        n_points = max(points.count(), 1)
        n_cells = min(isqrt(n_points), MAX_CELLS)
        sample_size = max(
            min(n_cells * _SAMPLE_PER_CELL, _REFINEMENT_SAMPLE_SIZE), n_cells
        )
        hashed = points.select(F.xxhash64(points.columns[0]).alias("lot"), "vec")
        sample = (
            hashed.filter(F.pmod("lot", F.lit(n_points)) < 2 * sample_size)
            .orderBy("lot")
            .limit(sample_size)
            .toArrow()
        )
        pivots = _fit_pivots(sample["vec"], n_cells)
        self.count = len(pivots)
        self.pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the `cell` that contains each point."""
        return (
            self.locate(points, F.lit(0))
            .drop("cells")
            .withColumnRenamed("home", "cell")
        )

    def locate(self, points: DataFrame, radius: Column) -> DataFrame:
        """Add each point's containing cell (`home`) and all `cells` within `radius` of the point, including `home`."""
        broadcast_pivots = self.pivots

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest_cells, (row_indices, cell_ids) = find_nearby_cells(
                    normalise_rows(as_matrix(batch["vec"])),
                    broadcast_pivots.value,
                    batch["radius"].to_numpy(),
                )
                offsets = np.searchsorted(
                    row_indices, np.arange(batch.num_rows + 1)
                ).astype(np.int32)
                assigned = batch.drop_columns("radius").append_column(
                    "home", pa.array(nearest_cells, pa.int32())
                )
                yield assigned.append_column(
                    "cells",
                    pa.ListArray.from_arrays(offsets, cell_ids.astype(np.int32)),
                )

        schema = (
            StructType(list(points.schema))
            .add("home", IntegerType())
            .add("cells", ArrayType(IntegerType()))
        )
        return points.withColumn("radius", radius.cast("double")).mapInArrow(
            add_cells, schema
        )


def _fit_pivots(sample: pa.ChunkedArray, n_cells: int) -> np.ndarray:
    """Fit pivots with a few iterations of spherical k-means."""
    if not len(sample):
        return np.empty((0, 0))
    points = normalise_rows(as_matrix(sample))
    pivots = points[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest_pivot(points, pivots), points)
        pivots = normalise_rows(sums[sums.any(axis=1)]) if sums.any() else pivots
    return pivots
