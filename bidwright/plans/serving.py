"""Serving datasets for the advertiser pages and charts. Chart data is written as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.ids import format_product_id, parse_product_number
from bidwright.functions.times import HOUR, batch_end
from bidwright.operators.catalogue import Catalogue
from bidwright.operators.embedding import sum_vectors_by
from bidwright.operators.ledger import billing_hour, aggregate_charges, with_state
from bidwright.operators.ranking import first_per_group, with_row_number
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import store


def latest_winner(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the latest win per product, breaking ties by latest `landed`, smallest uid, then highest price."""
    sort_order = [
        F.desc("ts"),
        F.desc("landed"),
        F.asc_nulls_last("uid"),
        F.desc_nulls_last("price"),
    ]
    return first_per_group(Inputs(spark, data).wins(), ["pid"], sort_order).select(
        "pid", "ts", "uid", "price"
    )


def winning_bids_for_product(
    spark: SparkSession, data: Locations, pid: str = format_product_id(0)
) -> DataFrame:
    """Return all wins for one product, numbered newest first in `seq` for range-based pagination."""
    wins = (
        Inputs(spark, data)
        .wins()
        .filter(F.col("pid") == pid)
        .select("uid", "pid", "ts", "price")
    )
    sort_order = [F.desc("ts"), F.asc_nulls_last("uid"), F.desc_nulls_last("price")]
    return with_row_number(wins, sort_order, "seq").select("seq", *wins.columns)


def revenue_series(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by nearest hour and write it to `revenue_points` in chronological order."""
    hourly_charges = aggregate_charges(Inputs(spark, data).wins(), billing_hour())
    points = hourly_charges.select(
        F.unix_millis("ts").alias("time"), F.col("cost").alias("revenue")
    ).orderBy("time")
    return store(
        points, f"{resolve_output_folder(spark, out_dir)}/revenue_points", "json"
    ).toDF("time_ms", "revenue")


def product_state_map(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    product_no: int = 0,
) -> DataFrame:
    """Count impressions per product number and upper-case state code.

    Writes all counts to `state_counts`, sorted so that product lookups scan little data, and the map data
    for `product_no` to `map_points`.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    product_wins = (
        inputs.wins()
        .withColumn("product_no", parse_product_number(F.col("pid")))
        .filter(F.isnotnull("product_no"))
    )
    grouped_wins = with_state(product_wins, inputs.profiles()).groupBy(
        "product_no", F.upper("state").alias("code")
    )
    counts = store(
        grouped_wins.agg(F.count("*").alias("n_ads")).orderBy("product_no", "code"),
        f"{output_path}/state_counts",
    )
    store(map_points(counts, product_no), f"{output_path}/map_points", "json")
    return counts


def map_points(state_counts: DataFrame, product_no: int) -> DataFrame:
    """Select one product's map data from `state_counts` as `code` and `value`."""
    return state_counts.filter(F.col("product_no") == product_no).select(
        "code", F.col("n_ads").alias("value")
    )


def product_score_series(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    product_no: int = 0,
) -> DataFrame:
    """Write one product's per-second index for the last hour of traffic to `score_points` in chronological order."""
    inputs = Inputs(spark, data)
    pid = format_product_id(product_no)
    ticks = inputs.ticks()
    end_seconds = (
        ticks.agg(F.unix_seconds(batch_end(F.max("arrived"), 1))).collect()[0][0] or 0
    )
    last_hour_ticks = ticks.filter(
        F.col("arrived") >= F.timestamp_seconds(F.lit(end_seconds - HOUR))
    )
    traffic = sum_vectors_by(
        last_hour_ticks, F.unix_millis(batch_end("arrived", 1)).alias("time")
    )
    scores = (
        Catalogue(inputs.products().filter(F.col("pid") == pid))
        .score_all(traffic)
        .orderBy("time")
    )
    points = store(
        scores.select("time", "score"),
        f"{resolve_output_folder(spark, out_dir)}/score_points",
        "json",
    )
    return points.select(
        F.lit(pid).alias("pid"), F.col("time").alias("time_ms"), "score"
    )
