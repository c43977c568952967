"""Product recommendations by collaborative filtering on impressions, without text features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import DAY, MICROS_PER_SECOND
from bidwright.operators.catalogue import Catalogue
from bidwright.operators.graph import DirectedEdges, iterate
from bidwright.operators.ledger import filter_impressions, edges_with_degrees
from bidwright.operators.linear import (
    gram_matrix,
    packed,
    random_columns,
    times_matrix,
    whitening,
)
from bidwright.operators.ranking import SCORE_DECIMALS
from bidwright.session import run_in_parallel
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize


def product_recommendations(
    spark: SparkSession, data: Locations, k: int = 10, holdout_seconds: int = DAY
) -> DataFrame:
    """Recommend the top `k` unseen products for each user.

    The ledger's last `holdout_seconds` are excluded from training so they can be used for evaluation.
    """
    impressions = filter_impressions(Inputs(spark, data).wins())
    max_ts = impressions.agg(F.unix_micros(F.max("ts"))).collect()[0][0] or 0
    return recommend(
        impressions.filter(
            F.col("ts")
            <= F.timestamp_micros(F.lit(max_ts - holdout_seconds * MICROS_PER_SECOND))
        ),
        k,
    )


def recommend(
    impressions: DataFrame, k: int, rank: int = 32, steps: int = 4
) -> DataFrame:
    """Return `uid`, `place`, `pid` and `score` from a low-rank model of the (`uid`, `pid`) pairs in `impressions`.

    The user-product interaction matrix is normalised by the square roots of both degrees, so that highly
    active users and large advertisers do not dominate. Power iteration finds its leading `rank`-dimensional
    subspace on the product side, and a user's scores are their row projected onto it (Shen et al., 2021).
    """
    spark = impressions.sparkSession
    edges = edges_with_degrees(impressions)
    weight = "1 / sqrt(n_users * n_products) AS weight"
    to_users, to_products = run_in_parallel(
        spark,
        lambda: DirectedEdges(edges.selectExpr("pid AS src", "uid AS dst", weight)),
        lambda: DirectedEdges(edges.selectExpr("uid AS src", "pid AS dst", weight)),
    )
    products = edges.selectExpr("pid AS node", "n_users").distinct()
    initial_basis = products.select("node", *random_columns("node", rank))
    basis = materialize(
        iterate(
            initial_basis,
            lambda values: to_products.carry(to_users.carry(values)),
            steps,
        )
    )

    # The basis is not orthonormal, so correct the product factors with the inverse of its Gram matrix.
    whitening_matrix = whitening(gram_matrix(basis, packed(rank), rank))
    rescaled = F.transform(packed(rank), lambda x: x * F.sqrt("n_users"))
    items = basis.join(products, "node").select(
        "node", times_matrix(rescaled, whitening_matrix @ whitening_matrix.T)
    )

    # Each history lists a product at most once, so the catalogue size bounds the collected list.
    histories = edges.groupBy("uid").agg(F.collect_list("pid").alias("seen"))
    users = (
        to_users.carry(basis)
        .select(F.col("node").alias("uid"), packed(rank).alias("vec"))
        .join(histories, "uid")
    )
    top_k = Catalogue(items.toDF("pid", "vec")).best_items(
        users, ["uid"], k, inner_product=True, skip="seen"
    )
    return top_k.select(
        "uid", "place", "pid", F.round("score", SCORE_DECIMALS).alias("score")
    )
