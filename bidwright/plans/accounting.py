"""Accounting jobs over the wins ledger. Every ledger row is counted, and a null price is treated as zero."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import DAY, HOUR, batch_end, utc_date
from bidwright.operators.auction import (
    latest_by_event_time,
    select_winners,
    with_effective_price,
)
from bidwright.operators.catalogue import EVENT_THRESHOLD
from bidwright.operators.joins import LookupTable
from bidwright.operators.ledger import (
    billing_hour,
    aggregate_charges,
    hourly_history,
    roll_up,
    with_state,
)
from bidwright.operators.ranking import top_per_group
from bidwright.session import run_in_parallel
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import KeyedTable, store

# Rollup tables derived from the hourly history, mapped to their grouping keys.
ROLLUPS = {
    "dashboardmap": ["pid", "state"],
    "revenuemap": ["state"],
    "revenueflow": ["ts"],
}

HISTORY_SCHEMA = "pid string, state string, ts timestamp, cnt bigint, cost double"

_COST_DECIMALS = 6


def accounting_job(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the ledger into the four accounting tables.

    `history1h` holds win counts and cost per product, state and nearest hour. The tables in `ROLLUPS` are
    derived from it, so the ledger is read once. Returns the union of all four, tagged with `table_name`.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    history = store(
        hourly_history(inputs.wins(), inputs.profiles()), f"{output_path}/history1h"
    )
    write_tasks = [
        partial(store, roll_up(history, *keys), f"{output_path}/{name}")
        for name, keys in ROLLUPS.items()
    ]
    combined = history.select(F.lit("history1h").alias("table_name"), "*")
    for name, table in zip(ROLLUPS, run_in_parallel(spark, *write_tasks)):
        combined = combined.unionByName(
            table.withColumn("table_name", F.lit(name)), allowMissingColumns=True
        )
    return combined


def advertiser_balance_job(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Write each advertiser's ad count, total cost and mean non-null price to `balances`."""
    per_product = Inputs(spark, data).wins().groupBy("pid")
    balances = per_product.agg(
        F.count("*").alias("cnt"),
        total("price").alias("cost"),
        F.avg("price").alias("avg_price"),
    )
    return store(balances, f"{resolve_output_folder(spark, out_dir)}/balances")


def running_balance(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each advertiser's hourly charges, with the running balance and rolling 24-hour spend."""
    hourly_window = Window.partitionBy("pid").orderBy(F.unix_seconds("ts"))
    return aggregate_charges(
        Inputs(spark, data).wins(), "pid", billing_hour()
    ).withColumns(
        {
            "balance": F.sum("cost").over(hourly_window),
            "cost_24h": F.sum("cost").over(hourly_window.rangeBetween(-23 * HOUR, 0)),
        }
    )


def state_top_products(spark: SparkSession, data: Locations, k: int = 10) -> DataFrame:
    """Return the top `k` advertisers by revenue in each state, with their share of the state's revenue."""
    inputs = Inputs(spark, data)
    wins = with_state(inputs.wins().filter(F.col("pid") != ""), inputs.profiles())
    share = F.try_divide("cost", F.sum("cost").over(Window.partitionBy("state")))
    revenue = aggregate_charges(wins, "state", "pid").withColumn("share", share)
    top_products = top_per_group(
        revenue, ["state"], [F.round("cost", _COST_DECIMALS).desc(), "pid"], k
    )
    return top_products.select("state", "place", "pid", "cnt", "cost", "share")


def repeated_charges(spark: SparkSession, data: Locations) -> DataFrame:
    """Find duplicate wins in the ledger and compute the refund for the extra charges."""
    grouped_wins = Inputs(spark, data).wins().groupBy("pid", "uid", "ts", "price")
    return (
        grouped_wins.agg(
            F.count("*").alias("n_copies"),
            F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed"),
        )
        .filter(F.col("n_copies") > 1)
        .withColumn(
            "refund", F.coalesce(F.col("price") * (F.col("n_copies") - 1), F.lit(0.0))
        )
    )


def ledger_price_audit(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each win with the bid in effect at its event time, and sum `charged` and `due` per advertiser.

    A win is `current` if it was charged that bid, `stale` if it was charged an earlier price of the product,
    `no_price` if its price is null, and otherwise `unmatched`. Non-current wins are written to `review`.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    bids = materialize(inputs.bids())
    price_changes = bids.groupBy("pid", "ts").agg(
        latest_by_event_time("bid_price").alias("bid_price")
    )
    offers = bids.groupBy("pid", F.col("bid_price").alias("price")).agg(
        F.min("ts").alias("first_offered")
    )
    wins = LookupTable(offers, "pid", "price").join(
        with_effective_price(inputs.wins(), price_changes, inputs.prices()), "left"
    )
    price = F.col("price")
    verdict = (
        F.when(price.isNull(), "no_price")
        .when(price == F.col("bid_price"), "current")
        .when(
            (price == F.col("opening_price")) | (F.col("first_offered") <= F.col("ts")),
            "stale",
        )
        .otherwise("unmatched")
    )
    amount_due = F.col("bid_price").alias("due")
    audited = materialize(
        wins.select(
            "pid", "uid", "price", "ts", "landed", amount_due, verdict.alias("verdict")
        )
    )
    store(audited.filter(F.col("verdict") != "current"), f"{output_path}/review")
    return audited.groupBy("pid", "verdict").agg(
        F.count("*").alias("cnt"),
        total("price").alias("charged"),
        total("due").alias("due"),
    )


def incremental_accounting_merge(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally merge wins into `history1h`, one UTC landing date at a time, oldest first.

    Late-arriving wins update hours that are already stored. The last merged date may have been incomplete, so
    each run starts by reprocessing it. If the ledger's row count before that date has changed, the history is
    fully rebuilt. Dates after `through` are left for a later run.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    schema = f"{HISTORY_SCHEMA}, n_runs int, last_run date, settled_cnt bigint, settled_cost double"
    history = KeyedTable(
        spark, f"{output_path}/history1h", schema, ["pid", "state", "ts"]
    )
    pending_wins = inputs.wins()

    last_merged_day = history.read().agg(F.max("last_run")).first()[0]
    if last_merged_day:
        is_settled = F.col("landed") < F.timestamp_seconds(
            F.unix_date(F.lit(last_merged_day)).cast("long") * DAY
        )
        if (
            history.read().agg(F.sum(_amount_before(last_merged_day, "cnt"))).first()[0]
            == pending_wins.filter(is_settled).count()
        ):
            pending_wins = pending_wins.filter(~is_settled)
        else:
            history.replace(history.read().limit(0))
    if through:
        pending_wins = pending_wins.filter(utc_date("landed") <= through)
    wins = with_state(pending_wins, inputs.profiles())
    updates = materialize(
        aggregate_charges(
            wins, "pid", "state", billing_hour(), utc_date("landed").alias("last_run")
        ),
        "last_run",
    )
    for (day,) in sorted(updates.select("last_run").distinct().collect()):
        day_updates = updates.filter(F.col("last_run") == day).withColumnsRenamed(
            {"cnt": "new_cnt", "cost": "new_cost"}
        )
        history.merge(day_updates, partial(_upsert_day, day), history.version() + 1)
    return history.read().drop("settled_cnt", "settled_cost")


def replay_revenue_backfill(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Backfill the hourly history from raw messages and bids, batching both by event time.

    This is the reference for checking the live system, which uses arrival time. Every hour covered by the
    messages is overwritten in `history1h`, even if it now has no wins; other hours are unchanged.
    """
    inputs = Inputs(spark, data)
    history = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/history1h",
        HISTORY_SCHEMA,
        ["ts"],
    )
    recomputed = materialize(
        hourly_history(_replay_auctions(inputs, "ts"), inputs.profiles())
    )
    if history.version() >= 0:
        covered_hours = (
            inputs.messages()
            .withColumn("ts", batch_end("ts"))
            .select(billing_hour())
            .distinct()
        )
        stale_hours = materialize(
            covered_hours.join(recomputed, "ts", "anti").join(
                history.read(), "ts", "semi"
            )
        )
        if not stale_hours.isEmpty():
            history.replace(LookupTable(stale_hours, "ts").join(history.read(), "anti"))
    history.upsert(recomputed)
    return history.read()


def lateness_cost_report(spark: SparkSession, data: Locations) -> DataFrame:
    """Report the impact of late-arriving messages and bids on each advertiser's bill.

    The auctions are replayed twice: by arrival time, as in the live system, and by event time, as in the
    backfill. `overcharge` is the live cost minus the backfill cost.
    """
    inputs = Inputs(spark, data)
    live_wins, backfill_wins = run_in_parallel(
        spark,
        *(partial(_replay_auctions, inputs, clock) for clock in ("arrived", "ts")),
    )
    return (
        aggregate_charges(live_wins, "pid")
        .toDF("pid", "live_cnt", "live_cost")
        .join(
            aggregate_charges(backfill_wins, "pid").toDF(
                "pid", "backfill_cnt", "backfill_cost"
            ),
            "pid",
            "full",
        )
        .fillna(0)
        .withColumn("overcharge", F.col("live_cost") - F.col("backfill_cost"))
    )


def _amount_before(day: date, amount_col: str) -> Column:
    """Return a stored row's amount from dates before `day`. The `settled_*` columns exclude the row's last run."""
    return F.when(F.col("last_run") == day, F.col(f"settled_{amount_col}")).otherwise(
        F.col(amount_col)
    )


def _upsert_day(day: date, rows: DataFrame) -> DataFrame:
    """Merge the new amounts for `day` into the stored rows, replacing any previous amounts from that date."""
    prior_run_count = F.col("n_runs") - (F.col("last_run") == day).cast("int")
    return rows.groupBy("pid", "state", "ts").agg(
        F.sum(F.coalesce("new_cnt", _amount_before(day, "cnt"))).alias("cnt"),
        F.sum(F.coalesce("new_cost", _amount_before(day, "cost"))).alias("cost"),
        F.sum(F.coalesce(prior_run_count, F.lit(1))).cast("int").alias("n_runs"),
        F.max("last_run").alias("last_run"),
        *(
            F.coalesce(F.sum(_amount_before(day, name)), F.lit(0)).alias(
                f"settled_{name}"
            )
            for name in ("cnt", "cost")
        ),
    )


def _replay_auctions(inputs: Inputs, clock: str) -> DataFrame:
    """Compute auction wins from raw messages and bids, batching both by the timestamp column `clock`."""

    def find_candidates() -> DataFrame:
        interests = inputs.word_model().embed(
            inputs.messages(), ["uid", batch_end(clock).alias("ts")]
        )
        return materialize(
            inputs.catalogue().above(interests.drop("n_words"), EVENT_THRESHOLD)
        )

    def find_price_changes() -> DataFrame:
        closing_price = F.max_by(
            "bid_price", F.struct(F.col(clock).alias("clock"), "arrived", "msg_id")
        ).alias("bid_price")
        batch_prices = (
            inputs.bids()
            .groupBy("pid", batch_end(clock).alias("seen_from"))
            .agg(closing_price)
        )
        return materialize(batch_prices.withColumnRenamed("seen_from", "ts"))

    candidates = with_effective_price(
        *run_in_parallel(inputs.spark, find_candidates, find_price_changes),
        inputs.prices(),
    )
    return select_winners(
        candidates, ["uid", "ts"], computed_scores=True
    ).withColumnRenamed("bid_price", "price")
