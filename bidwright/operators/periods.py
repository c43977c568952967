"""Interval merging for price validity periods and user sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.times import MINUTE, floor_time, shift_time
from bidwright.functions.vectors import vector_sum


def price_periods(prices: DataFrame) -> DataFrame:
    """Compact runs of equal prices into periods with `valid_from`, `valid_to` and `n_bids`.

    `prices` must have one `bid_price` per `pid` and `ts`. Runs are first merged within each minute, which has a
    bounded number of distinct timestamps regardless of volume. Only a minute's first and last runs can cross
    its boundaries, so only those are shuffled to a single task per product for the final merge.
    """
    bids = prices.select(
        "pid",
        floor_time("ts", MINUTE).alias("minute"),
        F.col("ts").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "bid_price",
        F.lit(1).alias("n_bids"),
    )
    runs = _merge_adjacent_runs(bids, ["pid", "minute"])
    is_boundary = (F.col("run") == 1) | F.isnull("valid_to")
    columns = ["pid", "valid_from", "valid_to", "bid_price", "n_bids"]
    return (
        runs.filter(~is_boundary)
        .select(*columns)
        .union(_merge_adjacent_runs(runs.filter(is_boundary), ["pid"]).select(*columns))
    )


def _merge_adjacent_runs(runs: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Per partition, merge each open-ended run with the next if prices match, or close it where the next starts."""
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    is_continuation = F.lag("valid_to").over(window).isNull() & (
        F.lag("bid_price").over(window) == F.col("bid_price")
    )
    flagged = runs.withColumns(
        {
            "is_new": F.when(is_continuation, 0).otherwise(1),
            "ends": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        flagged.withColumn("run", F.sum("is_new").over(window))
        .groupBy(*partition_keys, "run", "bid_price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("ends", "valid_from").alias("valid_to"),
            F.sum("n_bids").alias("n_bids"),
        )
    )


def build_partial_sessions(ticks: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate ticks into partial sessions with `uid`, `first_ts`, `last_ts`, `n_ticks` and `vec`.

    A user's ticks in one tumbling window of `gap_seconds` always belong to the same session. Aggregating
    them first reduces even the most active user to one row per window.
    """
    return (
        ticks.groupBy("uid", floor_time("ts", gap_seconds).alias("interval"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_ticks"),
            vector_sum().alias("vec"),
        )
        .drop("interval")
    )


def find_extendable_sessions(
    sessions: DataFrame, pieces: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the `sessions` that each user's new partial sessions (`pieces`) could extend, with the same columns.

    The overall time range of `pieces` is applied first as a literal predicate, so it is pushed down to the scan.
    """
    since = shift_time(F.min("first_ts"), -gap_seconds)
    until = shift_time(F.max("last_ts"), gap_seconds)
    global_bounds = pieces.agg(F.unix_micros(since), F.unix_micros(until)).first()
    earliest, latest = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in global_bounds
    )
    candidates = sessions.filter(
        (F.col("last_ts") >= earliest) & (F.col("first_ts") <= latest)
    )
    user_bounds = pieces.groupBy("uid").agg(since.alias("since"), until.alias("until"))
    return (
        candidates.join(user_bounds, "uid")
        .filter("last_ts >= since AND first_ts <= until")
        .select(pieces.columns)
    )


def join_sessions(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("uid").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "is_new",
            F.when(
                F.col("first_ts") <= shift_time(previous_end, gap_seconds), 0
            ).otherwise(1),
        )
        .withColumn("session", F.sum("is_new").over(window))
        .groupBy("uid", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_ticks").alias("n_ticks"),
            vector_sum().alias("vec"),
        )
        .drop("session")
    )
