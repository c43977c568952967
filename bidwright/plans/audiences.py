"""Audience analytics per product: reach, frequency, delivery, overlap and expansion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import utc_date
from bidwright.functions.vectors import cosine
from bidwright.operators.catalogue import EVENT_THRESHOLD
from bidwright.operators.embedding import sum_vectors_by
from bidwright.operators.graph import DAMPING, DirectedEdges, iterate
from bidwright.operators.joins import LookupTable
from bidwright.operators.ledger import (
    aggregate_charges,
    filter_impressions,
    edges_with_degrees,
)
from bidwright.operators.overlap import find_overlapping_sets
from bidwright.session import run_in_parallel
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store

# Each HyperLogLog sketch has 2^14 registers: at most 16 kB, with a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_product_reach(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct users each product reached per UTC day and overall (null `win_date`).

    One HyperLogLog sketch per product and day is written to `reach_sketches`. The sketches can be merged
    over any date range without rereading the ledger, which is how the overall rows are computed.
    """
    per_day = filter_impressions(Inputs(spark, data).wins()).groupBy(
        "pid", utc_date("ts").alias("win_date")
    )
    sketch = F.hll_sketch_agg(F.xxhash64("uid"), _SKETCH_BITS).alias("sketch")
    daily = store(
        per_day.agg(F.count("*").alias("n_ads"), sketch),
        f"{resolve_output_folder(spark, out_dir)}/reach_sketches",
    )
    overall = daily.groupBy("pid").agg(
        F.sum("n_ads").alias("n_ads"), F.hll_union_agg("sketch").alias("sketch")
    )
    return daily.unionByName(overall, allowMissingColumns=True).select(
        "pid", "win_date", "n_ads", F.hll_sketch_estimate("sketch").alias("reach")
    )


def ad_frequency_distribution(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute each product's distribution of impressions per user and UTC day, with the cost at each frequency.

    This shows how much is spent on repeat impressions, and therefore what a frequency cap could save.
    """
    daily_charges = aggregate_charges(
        filter_impressions(Inputs(spark, data).wins()), "pid", "uid", utc_date("ts")
    )
    return daily_charges.groupBy("pid", F.col("cnt").alias("times_shown")).agg(
        F.count("*").alias("n_user_days"), F.sum("cost").alias("cost")
    )


def audience_delivery_audit(
    spark: SparkSession, data: Locations, threshold: float = EVENT_THRESHOLD
) -> DataFrame:
    """Compare interested users with those reached per product and state, and split spend into on- and off-target.

    A user is interested if their summed interest vector scores above `threshold` against the product. Spend on
    a user or product without a vector is reported as `cost_unknown`.
    """
    inputs = Inputs(spark, data)
    user_vectors = materialize(sum_vectors_by(inputs.ticks(), "uid"))
    profiles = LookupTable(inputs.profiles(), "uid")
    demand = (
        inputs.catalogue()
        .above(profiles.join(user_vectors, "left").drop("uid"), threshold)
        .selectExpr("pid", "state")
    )

    charges = materialize(
        aggregate_charges(inputs.wins().filter(F.col("pid") != ""), "pid", "uid")
    )
    products = LookupTable(inputs.products().toDF("pid", "offered"), "pid")
    enriched = products.join(
        LookupTable(user_vectors, "uid").join(profiles.join(charges, "left"), "left"),
        "left",
    )
    classified = enriched.select(
        "pid",
        "state",
        "cost",
        (cosine("vec", "offered") > threshold).alias("on_target"),
    )
    on_target = F.col("on_target")
    cost = F.col("cost")
    return (
        classified.unionByName(demand, allowMissingColumns=True)
        .groupBy("pid", "state")
        .agg(
            F.count_if(cost.isNull()).alias("n_interested"),
            F.count_if(on_target).alias("n_reached"),
            total(F.when(on_target, cost)).alias("cost_on_target"),
            total(F.when(~on_target, cost)).alias("cost_off_target"),
            total(F.when(on_target.isNull(), cost)).alias("cost_unknown"),
        )
    )


def approx_audience_overlap(
    spark: SparkSession, data: Locations, min_share: float = 0.07
) -> DataFrame:
    """Find product pairs with overlapping audiences, with the share of users they have in common.

    The default `min_share` leaves enough margin to find nearly all pairs with an overlap of at least 0.1
    while reporting none below 0.04.
    """
    audiences = filter_impressions(Inputs(spark, data).wins()).selectExpr(
        "pid AS name", "uid AS member"
    )
    return find_overlapping_sets(audiences, min_share).toDF(
        "pid_a", "pid_b", "overlap_share"
    )


def audience_expansion_walk(
    spark: SparkSession, data: Locations, steps: int = 20
) -> DataFrame:
    """Find new users for the product with the largest audience, using a random walk with restart from that product.

    The walk runs on the bipartite product-user impression graph. `affinity` is a user's probability mass
    after `steps` steps. Users who have already seen the seed product are excluded.
    """
    edges = edges_with_degrees(filter_impressions(Inputs(spark, data).wins()))
    seed = materialize(
        edges.orderBy(F.desc("n_users"), "pid")
        .limit(1)
        .select(F.col("pid").alias("node"))
    )
    to_users, to_products = run_in_parallel(
        spark,
        lambda: DirectedEdges(
            edges.selectExpr(
                "pid AS src", "uid AS dst", f"{DAMPING}D / n_users AS weight"
            )
        ),
        lambda: DirectedEdges(
            edges.selectExpr(
                "uid AS src", "pid AS dst", f"{DAMPING}D / n_products AS weight"
            )
        ),
    )

    def propagate_two_hops(product_mass: DataFrame) -> DataFrame:
        return to_products.carry(to_users.carry(product_mass)).union(
            seed.withColumn("mass", F.lit(1 - DAMPING))
        )

    # User mass depends only on product mass from the previous step, so each side is computed only on
    # alternate steps. After an even number of steps, none of the initial mass is on a user node.
    initial_mass = seed.withColumn("mass", F.lit(1.0 if steps % 2 else 1 - DAMPING))
    user_scores = to_users.carry(
        iterate(initial_mass, propagate_two_hops, (steps - 1) // 2)
    ).toDF("uid", "affinity")
    seed_pid = F.lit(next((row.node for row in seed.collect()), None)).cast("string")
    new_users = user_scores.join(edges.filter(F.col("pid") == seed_pid), "uid", "anti")
    return new_users.filter(F.col("affinity") > 0).select(
        "uid", seed_pid.alias("seed_pid"), "affinity"
    )
