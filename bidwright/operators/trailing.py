"""Trailing window aggregations over each user's history.

To limit skew, each window partition holds either one short time bucket of a user's rows or one row per bucket.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidwright.functions.times import MICROS_PER_SECOND, MINUTE, floor_time, shift_time
from bidwright.functions.vectors import DIMENSIONS, vector_sum
from bidwright.storage.scratch import materialize


def peak_window_count(events: DataFrame, window_seconds: int) -> DataFrame:
    """Return the `peak` row count per `uid` in any end-exclusive sliding window of `window_seconds` over `ts`.

    Each row adds +1 at its timestamp and -1 one window length later, so the peak is the maximum running total.
    """
    deltas = F.stack(
        F.lit(2), F.col("ts"), F.lit(1), shift_time("ts", window_seconds), F.lit(-1)
    ).alias("ts", "step")
    bucketed = events.select("uid", deltas).withColumn("slot", floor_time("ts", MINUTE))
    running_totals = bucketed.withColumn(
        "rise", F.sum("step").over(Window.partitionBy("uid", "slot").orderBy("ts"))
    )
    buckets = running_totals.groupBy("uid", "slot").agg(
        F.sum("step").alias("net"), F.max("rise").alias("rise")
    )
    start_count = F.sum("net").over(Window.partitionBy("uid").orderBy("slot")) - F.col(
        "net"
    )
    return (
        buckets.withColumn("top", start_count + F.col("rise"))
        .groupBy("uid")
        .agg(F.max("top").alias("peak"))
    )


def trailing_sums(ticks: DataFrame, window_lengths: Sequence[int]) -> DataFrame:
    """Sum each user's strictly earlier vectors in the trailing window, returning `vec` per `uid`, `ts` and `window_s`.

    Each window combines a suffix of its oldest bucket, any full buckets in between, and a prefix of the current
    bucket. These partial sums are only ever added, so unlike differences of running totals they carry no
    rounding error from ticks outside the window.
    """
    bucket_seconds = gcd(*window_lengths)
    tick_sums = ticks.groupBy("uid", "ts").agg(vector_sum().alias("vec"))
    offset = F.pmod(F.unix_micros("ts"), F.lit(bucket_seconds * MICROS_PER_SECOND))
    bucket = F.unix_seconds(floor_time("ts", bucket_seconds))
    tick_sums = materialize(tick_sums.withColumns({"slot": bucket, "offset": offset}))
    queries = tick_sums.withColumn("window_s", F.explode(F.lit(list(window_lengths))))
    bucket_window = Window.partitionBy("uid", "slot")

    prefix_window = bucket_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = tick_sums.withColumn(
        "vec", _vector_sum_over(prefix_window)
    ).withColumn("window_s", F.explode(F.lit(list(window_lengths))))

    window_starts = queries.drop("vec").withColumn(
        "slot", F.col("slot") - F.col("window_s")
    )
    combined = window_starts.unionByName(tick_sums, allowMissingColumns=True)
    suffix_sums = combined.withColumn(
        "vec", _vector_sum_over(bucket_window.orderBy(F.desc("offset")))
    ).filter(F.isnotnull("window_s"))

    user_window = Window.partitionBy("uid").orderBy("slot")
    multi_bucket_lengths = [
        length for length in window_lengths if length > bucket_seconds
    ]
    buckets = tick_sums.groupBy("uid", "slot").agg(vector_sum().alias("vec"))
    buckets = buckets.withColumns(
        {
            f"last{n}": _vector_sum_over(
                user_window.rangeBetween(bucket_seconds - n, -1)
            )
            for n in multi_bucket_lengths
        }
    )
    interior_vec = F.coalesce(
        *(
            F.when(F.col("window_s") == n, F.col(f"last{n}"))
            for n in multi_bucket_lengths
        ),
        F.lit(None),
    )
    interior_sums = queries.join(
        materialize(buckets.drop("vec")), ["uid", "slot"]
    ).withColumn("vec", interior_vec)

    partial_sums = (
        prefix_sums.unionByName(suffix_sums)
        .unionByName(interior_sums.select(prefix_sums.columns))
        .filter("vec[0] IS NOT NULL")
    )
    return partial_sums.groupBy("uid", "ts", "window_s").agg(vector_sum().alias("vec"))


def _vector_sum_over(window: WindowSpec) -> Column:
    return F.array(*(F.sum(F.col("vec")[i]).over(window) for i in range(DIMENSIONS)))
