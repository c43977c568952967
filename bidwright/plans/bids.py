"""Bid price history and statistics. Here a bid takes effect at its event time, regardless of arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import (
    HOUR,
    batch_end,
    floor_time,
    last_instant,
    seconds_between,
    shift_time,
)
from bidwright.operators.auction import latest_by_arrival, latest_by_event_time
from bidwright.operators.periods import price_periods
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store


def latest_bids(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each product's latest bid, flagged `overwritten` if the last bid to arrive has a different price."""
    per_product = Inputs(spark, data).bids().groupBy("pid")
    return per_product.agg(
        F.max("ts").alias("ts"),
        latest_by_event_time("bid_price").alias("bid_price"),
        F.count("*").alias("n_bids"),
        (latest_by_arrival("bid_price") != latest_by_event_time("bid_price")).alias(
            "overwritten"
        ),
    )


def bid_price_history(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Compact the bid log into `price_periods` of constant price. Each product's last period is open-ended."""
    periods = price_periods(_get_last_price_per_timestamp(Inputs(spark, data).bids()))
    return store(periods, f"{resolve_output_folder(spark, out_dir)}/price_periods")


def time_weighted_bid_price(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute each product's hourly closing and time-weighted mean bid, forward-filling hours without bids.

    A product's hours range from its first bid to the latest bid across all products.
    """
    prices = materialize(_get_last_price_per_timestamp(Inputs(spark, data).bids()))
    end_epoch = (
        prices.agg(F.unix_seconds(batch_end(F.max("ts"), HOUR))).collect()[0][0] or 0
    )
    periods = price_periods(prices).withColumn(
        "valid_to", F.coalesce("valid_to", F.timestamp_seconds(F.lit(end_epoch)))
    )

    first_hour = F.unix_seconds(floor_time("valid_from", HOUR))
    last_second = F.unix_seconds(last_instant("valid_to"))
    duration = seconds_between(
        F.greatest("valid_from", "hour_start"),
        F.least("valid_to", shift_time("hour_start", HOUR)),
    )
    hourly_periods = (
        periods.withColumn(
            "hour", F.explode(F.sequence(first_hour, last_second, F.lit(HOUR)))
        )
        .withColumn("hour_start", F.timestamp_seconds("hour"))
        .select(
            "pid",
            "hour_start",
            "valid_from",
            "bid_price",
            duration.alias("held"),
            F.lit(0).alias("n_bids"),
        )
    )
    bid_counts = prices.select(
        "pid", floor_time("ts", HOUR).alias("hour_start"), "n_bids"
    )
    return (
        hourly_periods.unionByName(bid_counts, allowMissingColumns=True)
        .groupBy("pid", "hour_start")
        .agg(
            F.sum("n_bids").alias("n_bids"),
            F.max_by("bid_price", "valid_from").alias("close_price"),
            (F.sum(F.col("bid_price") * F.col("held")) / F.sum("held")).alias(
                "avg_price"
            ),
        )
    )


def approx_bid_quantiles(
    spark: SparkSession, data: Locations, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile bid per product and overall (null `pid`).

    Each estimate is an actual bid price, with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("bid_price", list(quantiles.values()), accuracy)
    summary = (
        Inputs(spark, data)
        .bids()
        .rollup("pid")
        .agg(F.count("*").alias("n_bids"), estimates.alias("estimates"))
    )
    quantile_cols = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return summary.filter(F.col("n_bids") > 0).select("pid", "n_bids", *quantile_cols)


def _get_last_price_per_timestamp(bids: DataFrame) -> DataFrame:
    return bids.groupBy("pid", "ts").agg(
        latest_by_arrival("bid_price").alias("bid_price"), F.count("*").alias("n_bids")
    )
