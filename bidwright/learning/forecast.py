"""Day-ahead revenue forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import HOUR, nearest_time
from bidwright.operators.ledger import aggregate_charges, with_state
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

HOURS_PER_DAY = 24


def revenue_forecast(spark: SparkSession, data: Locations) -> DataFrame:
    """Return `forecast` and `actual` revenue per state for the ledger's last 24 hours, training on earlier hours.

    The forecast is the state's mean hourly revenue times an hour-of-day seasonal factor. Seasonality is
    pooled across all states, as most have too few wins for an estimate of their own.
    """
    inputs = Inputs(spark, data)
    hour = (
        (F.unix_seconds(nearest_time("ts", HOUR)) / HOUR).cast("bigint").alias("hour")
    )
    revenue = materialize(
        aggregate_charges(with_state(inputs.wins(), inputs.profiles()), "state", hour)
    )
    first_hour, last_hour = (
        bound or 0 for bound in revenue.agg(F.min("hour"), F.max("hour")).collect()[0]
    )
    train_hours = range(first_hour, last_hour - HOURS_PER_DAY + 1)
    train_df = revenue.filter(F.col("hour") < train_hours.stop)
    holdout_df = revenue.filter(F.col("hour") >= train_hours.stop)

    levels = train_df.groupBy("state").agg(
        (F.sum("cost") / max(len(train_hours), 1)).alias("level")
    )
    horizon_df = levels.withColumn(
        "hour", F.explode(F.sequence(F.lit(train_hours.stop), F.lit(last_hour)))
    )
    seasonal_factor = F.lit(_hourly_seasonality(train_df, train_hours))[
        F.pmod("hour", F.lit(HOURS_PER_DAY))
    ]
    return (
        horizon_df.unionByName(holdout_df, allowMissingColumns=True)
        .groupBy("state", "hour")
        .agg(total("cost").alias("actual"), F.max("level").alias("level"))
        .filter(F.isnotnull("level"))
        .select(
            "state",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("ts"),
            "actual",
            F.greatest(F.col("level") * seasonal_factor, F.lit(0.0)).alias("forecast"),
        )
    )


def _hourly_seasonality(train_df: DataFrame, hours: range) -> list[float]:
    """Return the ratio of mean revenue to the overall mean for each hour of the day, or 1 if there is no data."""
    totals = dict(
        train_df.groupBy(F.pmod("hour", F.lit(HOURS_PER_DAY))).sum("cost").collect()
    )
    overall_mean = sum(totals.values()) / max(len(hours), 1)
    day_counts = [
        len(hours[(hour - hours.start) % HOURS_PER_DAY :: HOURS_PER_DAY])
        for hour in range(HOURS_PER_DAY)
    ]
    return [
        totals.get(hour, 0.0) / n / overall_mean if n and overall_mean > 0 else 1.0
        for hour, n in enumerate(day_counts)
    ]
