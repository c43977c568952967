"""Streaming aggregations: running counts over the tag topic and price quote summaries."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import BATCH_SECONDS
from bidwright.sources.decode import decode_quotes, decode_senders, explode_tags
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import AppendTable, SnapshotTable
from bidwright.streaming.runner import AUTO, RunMode, StreamJob


def topic_counts_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Maintain a running count of each interest tag in the `counts` table."""
    return _maintain_counts(
        StreamJob(spark, out_dir, mode), Inputs(spark, data), "tag", explode_tags
    )


def uid_char_counts_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Maintain user ID character counts in the `counts` table. Unexpected characters indicate malformed IDs."""

    def explode_uid_chars(ticks: DataFrame) -> DataFrame:
        return ticks.filter(F.col("uid") != "").select(
            F.explode(F.split("uid", "")).alias("symbol")
        )

    return _maintain_counts(
        StreamJob(spark, out_dir, mode),
        Inputs(spark, data),
        "symbol",
        explode_uid_chars,
    )


def count_user_messages(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
    window_seconds: int = 30,
) -> DataFrame:
    """Append per-user tag tick counts to `user_counts`, using a window that slides by one batch interval.

    The job starts from scratch if the output directory is empty, and otherwise restores its open windows from it.
    """
    job = StreamJob(spark, out_dir, mode)
    table = AppendTable(
        spark, job.path("user_counts"), "ts timestamp, uid string, cnt bigint"
    )
    senders = job.watermarked(Inputs(spark, data), "tag_ticks", decode_senders)
    counts = job.per_batch(
        senders, window_seconds, ["uid"], F.count("*").alias("cnt"), slide=BATCH_SECONDS
    )
    job.writes(counts.withColumnRenamed("batch_end", "ts"), table.append).run()
    return table.read()


def sliding_user_counts_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Run `count_user_messages`. To exercise checkpoint recovery, a final run stops with open windows, then resumes."""
    mode = mode.writing_to(out_dir)
    output_path = resolve_output_folder(spark, out_dir)
    if mode.final:
        count_user_messages(spark, data, output_path, replace(mode, final=False))
    return count_user_messages(spark, data, output_path, mode)


def tick_summary_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
    batch_seconds: int = 2,
) -> DataFrame:
    """Append each batch's quote count, average price and total volume to `summaries`, grouped and ordered by source."""
    job = StreamJob(spark, out_dir, mode)
    schema = "ts timestamp, source string, n_quotes bigint, avg_price double, total_volume bigint"
    table = AppendTable(spark, job.path("summaries"), schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_df.withColumnRenamed("batch_end", "ts").orderBy("ts", "source"),
            batch_id,
        )

    quotes = job.watermarked(Inputs(spark, data), "price_ticks", decode_quotes)
    aggs = [
        F.count("*").alias("n_quotes"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
    ]
    job.writes(
        job.per_batch(quotes, batch_seconds, ["source"], *aggs), write_batch
    ).run()
    return table.read()


def _maintain_counts(
    job: StreamJob, inputs: Inputs, key: str, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table = SnapshotTable(job.spark, job.path("counts"), f"{key} string, cnt bigint")
    counts = (
        extract(inputs.stream("tag_ticks", job.mode.batch_limit))
        .groupBy(key)
        .agg(F.count("*").alias("cnt"))
    )
    job.writes(counts, table.replace, "complete").run()
    return table.read()
