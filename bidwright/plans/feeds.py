"""Decode, validate, archive and replay the raw feeds."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.json import to_json_message
from bidwright.functions.numbers import parse_number
from bidwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TEN_MINUTES,
    floor_time,
    format_time,
    is_fresh,
    nearest_time,
    parse_time,
    seconds_between,
)
from bidwright.sources import archive, decode, schemas
from bidwright.sources.inputs import Inputs, Locations
from bidwright.sources.topics import StoredTopic, parse_payloads
from bidwright.storage.scratch import resolve_output_folder, create_scratch_folder
from bidwright.storage.tables import store

JSON_FEEDS = {
    "tweet_feed": decode.decode_messages,
    "bid_feed": decode.decode_bids,
    "event_feed": decode.decode_events,
}


def tweet_decode(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Decode raw messages into typed rows, with a rejection reason for each invalid record.

    Both partitions of the `messages` table are written in one pass: `status=accepted` holds the typed rows, and
    `status=quarantine` holds the rejected rows with their payload. Returns every row with its `verdict`.
    """
    status = F.when(F.col("verdict") == decode.OK, "accepted").otherwise("quarantine")
    decoded = decode.decode_messages(Inputs(spark, data).feed("tweet_feed")).withColumn(
        "status", status
    )
    stored = store(
        decoded,
        f"{resolve_output_folder(spark, out_dir)}/messages",
        partition_by="status",
    )
    return stored.select("msg_id", "verdict", "ts", "uid", "state", "words")


def tick_decode(spark: SparkSession, data: Locations) -> DataFrame:
    """Decode semicolon-delimited price quotes into typed rows, with a rejection reason for each invalid record."""
    quotes = decode.decode_quotes(Inputs(spark, data).table("price_ticks"))
    return quotes.select("msg_id", "verdict", "source", "price", "volume")


def feed_health_report(spark: SparkSession, data: Locations) -> DataFrame:
    """Count invalid, early, fresh and late (by at least a second) rows per JSON feed and arrival hour."""
    inputs = Inputs(spark, data)
    feeds = [
        decoder(inputs.feed(name)).select(F.lit(name).alias("feed"), "arrived", "ts")
        for name, decoder in JSON_FEEDS.items()
    ]
    lag = seconds_between("ts", "arrived")
    return (
        reduce(DataFrame.union, feeds)
        .groupBy("feed", floor_time("arrived", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("ts")).alias("n_invalid"),
            F.count_if(lag <= 0).alias("n_early"),
            F.count_if(is_fresh("ts", "arrived")).alias("n_fresh"),
            F.count_if(lag >= 1).alias("n_late"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def tick_time_buckets(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each tick's event time, arrival lag, and nearest 1-second, 1-minute, 10-minute and 1-hour buckets."""
    ticks = (
        Inputs(spark, data)
        .table("vector_ticks")
        .withColumn("ts", parse_time(F.col("tick")))
    )
    bucket_sizes = {"ts_1s": 1, "ts_1m": MINUTE, "ts_10m": TEN_MINUTES, "ts_1h": HOUR}
    return ticks.withColumns(
        {name: nearest_time("ts", seconds) for name, seconds in bucket_sizes.items()}
    ).select(
        "msg_id",
        "ts",
        *bucket_sizes,
        format_time("ts_10m").alias("iso_10m"),
        (F.unix_micros("ts") / MICROS_PER_SECOND).alias("epoch_s"),
        seconds_between("ts", "arrived").alias("lag_s"),
    )


def archive_hour_scan(
    spark: SparkSession, data: Locations, hour: datetime | None = None
) -> DataFrame:
    """Read the valid ticks from one hourly archive partition (the latest by default) without scanning the others.

    The archive is the `vector_archive` input. If it is not set, valid ticks are first archived to a scratch folder.
    """
    inputs = Inputs(spark, data)
    path = inputs.locations.get("vector_archive")
    if not path:
        path = f"{create_scratch_folder(spark)}/vector_ticks"
        archive.write_archive(
            inputs.feed("vector_ticks").filter(decode.is_valid_tick()), path
        )
    ticks = archive.read_hour(spark, path, hour).filter(decode.is_valid_tick())
    return ticks.select(
        parse_time(F.col("tick")).alias("ts"),
        "uid",
        F.col("topic").alias("vec"),
        parse_number(F.col("weight")).alias("weight"),
    )


def winning_bids_publish(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Publish the ledger to the stored topic `winning_bids` as keyed JSON. Returns each win with its message.

    Subsequent runs publish only the wins that are not already in the topic.
    """
    topic = StoredTopic(spark, f"{resolve_output_folder(spark, out_dir)}/winning_bids")
    payload = to_json_message(pid="pid", uid="uid", price="price", ts="ts").alias(
        "payload"
    )
    messages = (
        Inputs(spark, data).wins().select(payload, F.col("landed").alias("arrived"))
    )
    batch_ids = topic.numbers()
    if batch_ids:
        messages = messages.exceptAll(topic.read().select("payload", "arrived"))
    topic.publish(
        messages, max(batch_ids, default=-1) + 1, F.col("payload"), F.col("arrived")
    )
    return parse_payloads(
        topic.read(), schemas.WINNER_SCHEMA, "msg_key", "payload"
    ).drop("msg_id", "arrived")
