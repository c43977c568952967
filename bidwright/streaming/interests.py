"""Track user sessions and interests by event time, accepting arbitrarily late ticks.

A watermark cannot allow unbounded lateness, so these jobs pre-aggregate each micro-batch to a few rows per
user and merge them into the output table, which is their only state.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.functions.times import HOUR, MINUTE, batch_end, seconds_between
from bidwright.functions.vectors import vector_mean
from bidwright.operators.periods import (
    build_partial_sessions,
    join_sessions,
    find_extendable_sessions,
)
from bidwright.sources.decode import decode_ticks
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize
from bidwright.storage.tables import KeyedTable, TimeSortedTable
from bidwright.streaming.runner import AUTO, RunMode, StreamJob, with_rejection

SESSION_SCHEMA = "uid string, first_ts timestamp, last_ts timestamp, n_ticks bigint, pid string, score double, vec array<double>"
INTEREST_SCHEMA = (
    "uid string, last_ts timestamp, n_ticks bigint, vec array<double>, weight double"
)

# Ticks are pre-aggregated in time buckets of this many half-lives, so the decay factor cannot underflow.
_HALF_LIVES_PER_BUCKET = 24


def user_sessions_stream(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
    gap_seconds: int = MINUTE,
) -> DataFrame:
    """Sessionize each user's ticks and upsert the sessions, with their best-matching products, into `sessions`.

    A session ends after more than `gap_seconds` of inactivity. A late tick may merge two stored sessions.
    Each micro-batch rebuilds and rescores only the sessions that their user's new ticks could extend.
    """
    inputs = Inputs(spark, data)
    job = StreamJob(spark, out_dir, mode)
    catalogue = inputs.catalogue()
    table = TimeSortedTable(
        spark, job.path("sessions"), SESSION_SCHEMA, ["uid", "first_ts"], by="last_ts"
    )

    def merge_batch(ticks: DataFrame, batch_id: int) -> None:
        partial_sessions = materialize(build_partial_sessions(ticks, gap_seconds))
        affected_sessions = materialize(
            find_extendable_sessions(table.read(), partial_sessions, gap_seconds)
        )
        sessions = join_sessions(
            partial_sessions.unionByName(affected_sessions), gap_seconds
        )
        scored = catalogue.best_items(
            sessions.withColumn("sum", F.col("vec")), table.key, 1, keep_unmatched=True
        )
        scored = materialize(scored.withColumnRenamed("sum", "vec"))
        tombstones = affected_sessions.select(table.key).join(scored, table.key, "anti")
        table.upsert(scored.unionByName(tombstones, allowMissingColumns=True), batch_id)

    job.writes(_read_tick_stream(inputs, mode), merge_batch).run()
    return table.read().drop("vec")


def decayed_interest_stream(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
    half_life_seconds: int = HOUR,
) -> DataFrame:
    """Maintain each user's exponentially decayed mean vector in `interests`, with half-life `half_life_seconds`.

    Each row also stores the total `weight` of its ticks as of `last_ts`, which is enough to merge incrementally.
    """
    job = StreamJob(spark, out_dir, mode)
    table = KeyedTable(spark, job.path("interests"), INTEREST_SCHEMA, ["uid"])

    def decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life_seconds)

    def merge_with_decay(df: DataFrame) -> DataFrame:
        max_ts = F.max("last_ts").over(Window.partitionBy("uid"))
        return _merge_partial_aggregates(
            df.withColumn("weight", F.col("weight") * decay("last_ts", max_ts)), "uid"
        )

    def merge_batch(ticks: DataFrame, batch_id: int) -> None:
        bucket_end = batch_end("ts", half_life_seconds * _HALF_LIVES_PER_BUCKET)
        weighted_ticks = ticks.withColumn("stretch_end", bucket_end).withColumns(
            {
                "last_ts": F.col("ts"),
                "n_ticks": F.lit(1),
                "weight": decay("ts", "stretch_end"),
            }
        )
        buckets = _merge_partial_aggregates(weighted_ticks, "uid", "stretch_end")
        partial_aggregates = buckets.withColumn(
            "weight", F.col("weight") / decay("last_ts", "stretch_end")
        )
        table.merge(partial_aggregates.drop("stretch_end"), merge_with_decay, batch_id)

    job.writes(_read_tick_stream(Inputs(spark, data), mode), merge_batch).run()
    return table.read().drop("weight")


def _read_tick_stream(inputs: Inputs, mode: RunMode) -> DataFrame:
    return with_rejection(
        decode_ticks(inputs.stream(inputs.tick_feed, mode.batch_limit)),
        inputs.tick_feed,
    )


def _merge_partial_aggregates(df: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates whose weights are decayed to the same reference time."""
    return df.groupBy(*keys).agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("n_ticks").alias("n_ticks"),
        vector_mean(weight="weight").alias("vec"),
        F.sum("weight").alias("weight"),
    )
