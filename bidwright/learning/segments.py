"""User segmentation and principal component analysis of interest vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.vectors import (
    DIMENSIONS,
    distance,
    divide_vector,
    is_nonzero,
    norm,
    vector_mean,
)
from bidwright.operators.embedding import sum_vectors_by
from bidwright.operators.joins import LookupTable
from bidwright.operators.linear import gram_matrix
from bidwright.session import create_small_df
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store


def consumer_segments(
    spark: SparkSession, data: Locations, out_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Cluster users into `k` segments with k-means on their normalised interest vectors.

    Writes each segment's centroid and its nearest product to `centres`. Returns each user's segment, their
    distance from its centroid, and that product.
    """
    inputs = Inputs(spark, data)
    vector_sums = (
        sum_vectors_by(inputs.ticks(), "uid")
        .filter(is_nonzero())
        .withColumn("length", norm())
    )
    users = materialize(
        vector_sums.select("uid", divide_vector("vec", "length").alias("vec"))
    )
    if users.agg(F.min("vec") != F.max("vec")).collect()[0][0]:
        features = users.withColumn("features", array_to_vector("vec"))
        assignments = (
            KMeans(k=k, maxIter=40, tol=1e-2, seed=0, predictionCol="segment")
            .fit(features)
            .transform(features)
        )
    else:
        # MLlib cannot cluster fewer than two distinct points.
        assignments = users.withColumn("segment", F.lit(0))

    means = (
        assignments.groupBy("segment")
        .agg(vector_mean().alias("vec"))
        .withColumn("centre", F.col("vec"))
    )
    nearest_products = inputs.catalogue().best_items(
        means, ["segment"], 1, keep_unmatched=True
    )
    centroids = store(
        nearest_products.select("segment", "centre", "pid"),
        f"{resolve_output_folder(spark, out_dir)}/centres",
    )
    joined_df = LookupTable(centroids, "segment").join(assignments)
    return joined_df.select(
        "uid", "segment", distance("vec", "centre").alias("distance"), "pid"
    )


def interest_axes(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the principal components of all interest vectors, with their explained variance and variance ratio.

    The covariance is computed in one pass on data shifted by one of the input vectors. This keeps it
    numerically stable, and exactly zero if all vectors are equal, in which case the result is empty.
    """
    schema = "axis int, variance double, share double, direction array<double>"
    ticks = Inputs(spark, data).ticks().select("vec")
    origin = next((row.vec for row in ticks.take(1)), [0.0] * DIMENSIONS)
    offsets = [F.col("vec")[i] - component for i, component in enumerate(origin)]
    gram = gram_matrix(ticks, F.array(*offsets, F.lit(1.0)), DIMENSIONS + 1)
    cross_products = gram[:-1, :-1]
    sums = gram[-1, :-1]
    count = gram[-1, -1]
    if not cross_products.any():
        return create_small_df(spark, [], schema)

    variances, eigenvectors = np.linalg.eigh(
        (cross_products - np.outer(sums, sums) / count) / (count - 1)
    )
    variances = np.maximum(variances[::-1], 0)
    axes = []
    for variance, eigenvector in zip(variances, eigenvectors.T[::-1]):
        sign_normalised = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).argmax()]
        )
        axes.append(
            (
                len(axes) + 1,
                float(variance),
                float(variance / variances.sum()),
                sign_normalised.tolist(),
            )
        )
    return create_small_df(spark, axes, schema)
