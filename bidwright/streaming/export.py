"""Export topics to the hourly archive or to Kafka."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.sources import archive, topics
from bidwright.sources.decode import is_valid_tick
from bidwright.sources.inputs import Inputs, Locations, resolve_locations
from bidwright.storage import files
from bidwright.streaming.runner import CATCH_UP, RunMode, StreamJob


def archive_topic_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = CATCH_UP,
) -> DataFrame:
    """Copy the ticks that are not yet archived, valid or not, to `archive/vector_ticks`, and end.

    Meant to be scheduled every few minutes. Spark's file sink logs what it has committed, so each row is
    archived once, and a late row adds a file to an older folder. Returns what each folder holds.
    """
    job = StreamJob(spark, out_dir, mode)
    path = job.path("archive/vector_ticks")
    files.make_folder(spark, path)
    records = archive.to_archive_records(
        Inputs(spark, data).stream("vector_ticks", mode.batch_limit)
    )
    sink = (
        records.writeStream.format("json")
        .partitionBy(*archive.PARTITION_COLUMNS)
        .options(path=path, compression="gzip")
    )
    job.writes_to(sink).run()
    return (
        archive.read_archive(spark, path)
        .groupBy(archive.format_partition_name().alias("folder"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid_tick()).alias("n_valid"),
            F.count_distinct("uid").alias("n_users"),
        )
    )


def forward_to_kafka(
    spark: SparkSession, data: Locations, out_dir: str, mode: RunMode = CATCH_UP
) -> None:
    """Forward the stored topic at location `topic` to the `kafka://` location `target`, with at-least-once delivery.

    Requires Spark's Kafka connector on the classpath.
    """
    locations = resolve_locations(data)
    options, name = topics.parse_kafka_location(locations["target"])
    messages = topics.to_kafka(
        topics.StoredTopic(spark, locations["topic"]).stream(mode.batch_limit)
    )
    StreamJob(spark, out_dir, mode).writes_to(
        messages.writeStream.format("kafka").options(topic=name, **options)
    ).run()
