"""Ledger transformations shared by multiple jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import HOUR, nearest_time
from bidwright.operators.joins import LookupTable
from bidwright.storage.scratch import materialize


def with_state(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each user's `state`. The left join keeps rows for unknown users so that totals are preserved."""
    return LookupTable(profiles, "uid").join(df, "left")


def billing_hour() -> Column:
    """Return a win's billing hour: its `ts` rounded to the nearest hour."""
    return nearest_time("ts", HOUR).alias("ts")


def aggregate_charges(wins: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the win count `cnt` and total `cost` per group."""
    return wins.groupBy(*keys).agg(
        F.count("*").alias("cnt"), total("price").alias("cost")
    )


def hourly_history(wins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate `cnt` and `cost` by `pid`, `state` and billing hour `ts`."""
    return aggregate_charges(with_state(wins, profiles), "pid", "state", billing_hour())


def roll_up(history: DataFrame, *keys: str) -> DataFrame:
    """Sum `cnt` and `cost` at the coarser grain given by `keys`."""
    return history.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"), F.sum("cost").alias("cost")
    )


def filter_impressions(wins: DataFrame) -> DataFrame:
    """Return the wins with a non-null `uid` and a non-empty `pid`."""
    return wins.filter(F.isnotnull("uid") & (F.col("pid") != ""))


def edges_with_degrees(impressions: DataFrame) -> DataFrame:
    """Materialize the distinct (`uid`, `pid`) edges with user degree `n_products` and product degree `n_users`."""
    edges = materialize(impressions.select("uid", "pid").distinct())
    product_degrees = LookupTable(
        edges.groupBy("pid").agg(F.count("*").alias("n_users")), "pid"
    )
    return materialize(
        product_degrees.join(edges).withColumn(
            "n_products", F.count("*").over(Window.partitionBy("uid"))
        )
    )
