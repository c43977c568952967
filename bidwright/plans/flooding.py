"""Detect accounts that flood the message topic and report the cost of the ads shown to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import HOUR
from bidwright.operators.joins import LookupTable
from bidwright.operators.ledger import aggregate_charges, filter_impressions, roll_up
from bidwright.operators.trailing import peak_window_count
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store


def flooding_senders_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    limit: int = 30,
    span_seconds: int = HOUR,
) -> DataFrame:
    """Flag senders with more than `limit` messages in any sliding window of `span_seconds`.

    Writes the senders to `flagged_senders` and their ad costs per product to `flood_costs`. Messages are
    deduplicated by sender and event time, so redelivery and late arrival do not affect the counts.

    Returns each flagged sender's `peak` with the win count and cost per product, or with a null product if
    the sender had no impressions.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    peak_counts = peak_window_count(
        inputs.messages().select("uid", "ts").distinct(), span_seconds
    )
    flagged = store(
        peak_counts.filter(F.col("peak") > limit), f"{output_path}/flagged_senders"
    )
    charges = materialize(
        aggregate_charges(
            LookupTable(flagged, "uid").join(filter_impressions(inputs.wins()), "semi"),
            "uid",
            "pid",
        )
    )
    store(roll_up(charges, "pid"), f"{output_path}/flood_costs")
    return (
        flagged.join(charges, "uid", "left")
        .select("uid", "pid", "peak", "cnt", "cost")
        .fillna(0)
    )
