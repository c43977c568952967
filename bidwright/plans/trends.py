"""Trends in user interests and product affinity over time and across states."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.functions.ids import fallback_region
from bidwright.functions.times import (
    HOUR,
    TEN_MINUTES,
    nearest_time,
    parse_time,
    utc_hour,
)
from bidwright.functions.vectors import (
    cosine,
    divide_vector,
    is_nonzero,
    norm,
    vector_mean,
)
from bidwright.operators.auction import explode_candidates
from bidwright.operators.catalogue import EVENT_THRESHOLD, Catalogue
from bidwright.operators.embedding import sum_vectors_by
from bidwright.operators.ledger import with_state
from bidwright.operators.ranking import score_desc, top_per_group
from bidwright.session import run_in_parallel
from bidwright.sources import archive, decode
from bidwright.sources.inputs import Inputs, Locations
from bidwright.sources.models import CSV_CATALOGUE
from bidwright.storage.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from bidwright.storage.tables import store


def regional_history_job(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Score each CSV catalogue product against each state's mean interest vector and write to `history10m`.

    Ticks are read from the `vector_archive` input; if it is not set, they are first written to a scratch archive.
    Invalid ticks are written to `quarantine` and counted in `quarantine_counts`.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    archive_path = inputs.locations.get("vector_archive")
    if not archive_path:
        archive_path = f"{create_scratch_folder(spark)}/vector_ticks"
        archive.write_archive(inputs.feed("vector_ticks"), archive_path)
    null_metadata = {
        "msg_id": F.lit(None).cast("bigint"),
        "arrived": F.lit(None).cast("timestamp"),
    }
    ticks = decode.decode_ticks(
        archive.read_archive(spark, archive_path).withColumns(null_metadata)
    )

    # Aggregate invalid ticks in separate groups so that the archive is parsed only once for both outputs.
    invalid_partition_id = F.when(F.col("verdict") != decode.OK, F.spark_partition_id())
    group_keys = [
        "verdict",
        "payload",
        "task",
        "state",
        nearest_time("ts", TEN_MINUTES).alias("ts"),
    ]
    ticks_with_state = with_state(
        ticks.withColumn("task", invalid_partition_id), inputs.profiles()
    )
    mean_vectors = ticks_with_state.groupBy(group_keys).agg(
        vector_mean().alias("vec"), F.count("*").alias("n")
    )
    groups, catalogue = run_in_parallel(
        spark,
        lambda: materialize(mean_vectors),
        lambda: inputs.catalogue(CSV_CATALOGUE),
    )

    def write_history() -> DataFrame:
        scores = catalogue.score_all(decode.accepted(groups).drop("n"))
        return store(
            scores.select("pid", "state", "ts", "score"), f"{output_path}/history10m"
        )

    def write_quarantine() -> None:
        expanded_rows = groups.filter(F.col("verdict") != decode.OK).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "n"))
        )
        invalid_ticks = store(
            expanded_rows.select("verdict", "payload"), f"{output_path}/quarantine"
        )
        store(
            invalid_ticks.groupBy("verdict").agg(F.count("*").alias("n_rows")),
            f"{output_path}/quarantine_counts",
        )

    return run_in_parallel(spark, write_history, write_quarantine)[0]


def region_bucket_vectors(spark: SparkSession, data: Locations) -> DataFrame:
    """Average interest vectors by ten-minute bucket and fallback region, for use without user profiles."""
    group_keys = [
        nearest_time("ts", TEN_MINUTES).alias("ts"),
        fallback_region(F.col("uid")).alias("region"),
    ]
    return (
        Inputs(spark, data)
        .ticks()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_ticks"), vector_mean().alias("vec"))
    )


def product_index_column_average(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute each product's hourly mean affinity over active users, with its rank and hour-over-hour change.

    Users are weighted equally. Their mean cosine similarity equals the product's similarity to the mean of
    their unit vectors times the norm of that mean, which avoids scoring individual user-product pairs.
    """
    inputs = Inputs(spark, data)
    unit_vectors = (
        _sum_vectors_per_user_hour(inputs.ticks())
        .withColumn("length", norm())
        .withColumn("vec", divide_vector("vec", "length"))
    )
    hourly_means = unit_vectors.groupBy("ts").agg(
        F.count("*").alias("n_users"), vector_mean().alias("vec")
    )
    similarities = Catalogue(inputs.products().filter(is_nonzero())).score_all(
        hourly_means.withColumn("length", norm())
    )
    scores = similarities.withColumn(
        "score", F.coalesce(F.col("score") * F.col("length"), F.lit(0.0))
    )
    prev_hour_window = (
        Window.partitionBy("pid")
        .orderBy(F.unix_seconds("ts"))
        .rangeBetween(-HOUR, -HOUR)
    )
    return scores.select(
        "pid",
        "ts",
        "n_users",
        "score",
        F.row_number()
        .over(Window.partitionBy("ts").orderBy(score_desc(), "pid"))
        .alias("place"),
        (F.col("score") - F.max("score").over(prev_hour_window)).alias("score_change"),
    )


def product_best_slots(spark: SparkSession, data: Locations, k: int = 3) -> DataFrame:
    """Return the top `k` (state, UTC hour of day) slots per product by number of interested users."""
    inputs = Inputs(spark, data)
    candidates = explode_candidates(inputs.events()).filter(
        F.col("score") > EVENT_THRESHOLD
    )
    user_event_counts = candidates.groupBy(
        "pid", "uid", utc_hour("ts").alias("hour_of_day")
    ).count()
    slots = (
        with_state(user_event_counts, inputs.profiles())
        .filter(F.isnotnull("state"))
        .groupBy("pid", "state", "hour_of_day")
        .agg(F.count("*").alias("n_users"), F.sum("count").alias("n_events"))
    )
    top_slots = top_per_group(
        slots,
        ["pid"],
        [F.desc("n_users"), F.desc("n_events"), "state", "hour_of_day"],
        k,
    )
    return top_slots.select(
        "pid", "place", "state", "hour_of_day", "n_users", "n_events"
    )


def interest_drift(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the cosine similarity between each user's successive active hours; 1 means unchanged interests."""
    user_window = Window.partitionBy("uid").orderBy("ts")
    return (
        _sum_vectors_per_user_hour(Inputs(spark, data).ticks())
        .withColumns(
            {
                "prev_ts": F.lag("ts").over(user_window),
                "prev_vec": F.lag("vec").over(user_window),
            }
        )
        .filter(F.isnotnull("prev_ts"))
        .select("uid", "ts", "prev_ts", cosine("vec", "prev_vec").alias("score"))
    )


def trending_tags(spark: SparkSession, data: Locations, k: int = 5) -> DataFrame:
    """Return the top `k` tags per ten-minute bucket by gain in distinct users over the previous bucket."""
    ticks = Inputs(spark, data).table("tag_ticks").filter(F.col("uid") != "")
    parsed_ticks = decode.evaluate_once(ticks, ts=parse_time(F.col("tick"))).filter(
        F.isnotnull("ts")
    )
    prev_bucket_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_seconds("ts"))
        .rangeBetween(-TEN_MINUTES, -TEN_MINUTES)
    )
    tag_gains = (
        decode.explode_tags(parsed_ticks)
        .groupBy(nearest_time("ts", TEN_MINUTES).alias("ts"), "tag")
        .agg(F.count_distinct("uid").alias("n_users"))
        .withColumn(
            "gain",
            F.col("n_users")
            - F.coalesce(F.max("n_users").over(prev_bucket_window), F.lit(0)),
        )
        .filter(F.col("gain") > 0)
    )
    return top_per_group(tag_gains, ["ts"], [F.desc("gain"), "tag"], k).select(
        "ts", "place", "tag", "n_users", "gain"
    )


def _sum_vectors_per_user_hour(ticks: DataFrame) -> DataFrame:
    return sum_vectors_by(ticks, "uid", nearest_time("ts", HOUR).alias("ts")).filter(
        is_nonzero()
    )
