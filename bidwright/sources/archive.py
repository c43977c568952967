"""The interest vector archive: gzipped JSON Lines partitioned by year, month, day and hour."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import parse_time, utc_date, utc_hour
from bidwright.sources import schemas
from bidwright.storage import files

PARTITION_COLUMNS = ["year", "month", "day", "hour"]


def to_archive_records(ticks: DataFrame) -> DataFrame:
    """Add partition columns to raw ticks from the UTC hour of `tick`, or of `arrived` if `tick` cannot be parsed.

    No shuffle is needed: topics are stored roughly in time order, so each task writes to few partitions.
    """
    timestamped_ticks = ticks.withColumn(
        "at", F.coalesce(parse_time(F.col("tick")), "arrived")
    )
    date, hour = utc_date("at"), utc_hour("at")
    date_parts = {
        "year": (F.year(date), 4),
        "month": (F.month(date), 2),
        "day": (F.day(date), 2),
        "hour": (hour, 2),
    }
    partition_cols = [
        F.lpad(value.cast("string"), width, "0").alias(name)
        for name, (value, width) in date_parts.items()
    ]
    return timestamped_ticks.select("tick", "uid", "weight", "topic", *partition_cols)


def format_partition_name() -> Column:
    """Format an archived record's partition values as a single string, e.g. `2024/02/29/21`."""
    return F.concat_ws("/", *PARTITION_COLUMNS)


def write_archive(ticks: DataFrame, path: str) -> None:
    """Write raw ticks to a new partitioned archive."""
    to_archive_records(ticks).write.partitionBy(*PARTITION_COLUMNS).json(
        path, compression="gzip"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived records, including their partition columns."""
    partition_schema = ", ".join(f"{name} string" for name in PARTITION_COLUMNS)
    return spark.read.schema(
        f"{schemas.ARCHIVED_TICK_SCHEMA}, {partition_schema}"
    ).json(path)


def read_hour(
    spark: SparkSession, path: str, hour: datetime | None = None
) -> DataFrame:
    """Read the partition for one UTC hour, by default the latest. Files in other partitions are not opened."""
    partition_values = (
        _get_partition_values(hour)
        if hour
        else _get_latest_partition_values(spark, path)
    )
    if partition_values and files.exists(spark, f"{path}/_spark_metadata"):
        # The streaming file sink logs its committed files, but Spark uses that log only when reading the root path.
        return (
            read_archive(spark, path)
            .filter(format_partition_name() == "/".join(partition_values))
            .drop(*PARTITION_COLUMNS)
        )
    partition_path = _build_partition_path(path, partition_values)
    existing_paths = (
        [partition_path]
        if partition_values and files.exists(spark, partition_path)
        else []
    )
    return spark.read.schema(schemas.ARCHIVED_TICK_SCHEMA).json(existing_paths)


def _get_partition_values(hour: datetime) -> list[str]:
    utc = hour.astimezone(timezone.utc) if hour.tzinfo else hour
    return [f"{utc.year:04d}", f"{utc.month:02d}", f"{utc.day:02d}", f"{utc.hour:02d}"]


def _get_latest_partition_values(spark: SparkSession, path: str) -> list[str]:
    partition_values: list[str] = []
    for column in PARTITION_COLUMNS:
        dir_names = files.list_names(
            spark, _build_partition_path(path, partition_values), f"{column}=*"
        )
        if not dir_names:
            return []
        partition_values.append(dir_names[-1].partition("=")[2])
    return partition_values


def _build_partition_path(path: str, partition_values: list[str]) -> str:
    return "/".join(
        [
            path,
            *(
                f"{column}={value}"
                for column, value in zip(PARTITION_COLUMNS, partition_values)
            ),
        ]
    )
