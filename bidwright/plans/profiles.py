"""Upsert users' latest reported states into the user profile table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.operators.auction import latest_by_event_time
from bidwright.sources import schemas
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import KeyedTable


def profile_upsert(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest reported state into `user_profiles`, a copy of the input profiles.

    Returns every user with their state and the merge outcome: `inserted`, `updated` or `kept`.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    profiles = KeyedTable(
        spark,
        f"{output_path}/user_profiles",
        schemas.TABLE_SCHEMAS["user_profiles"],
        ["uid"],
    )
    profiles.replace(inputs.profiles(), 0)

    existing_profiles = profiles.read().withColumn("is_known", F.lit(True))
    messages_with_state = inputs.messages().filter(F.col("state") != "")
    latest_states = messages_with_state.groupBy("uid").agg(
        latest_by_event_time("state").alias("reported")
    )
    new_state = F.coalesce("reported", "state")
    is_unchanged = new_state.eqNullSafe(F.col("state"))
    outcome = (
        F.when(F.isnull("is_known"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
        .alias("outcome")
    )
    merged = materialize(
        existing_profiles.join(latest_states, "uid", "full").select(
            "uid", new_state.alias("state"), outcome
        )
    )
    profiles.upsert(merged.filter(F.col("outcome") != "kept"))
    return merged
