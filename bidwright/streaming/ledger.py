"""Streaming jobs that ingest winning bids into the ledger and aggregate revenue incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import finite_or_null, total
from bidwright.functions.times import HOUR, shift_time
from bidwright.operators.joins import LookupTable
from bidwright.operators.ledger import billing_hour
from bidwright.sources import schemas
from bidwright.sources.inputs import Inputs, Locations
from bidwright.sources.topics import parse_payloads
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import AppendTable, KeyedTable
from bidwright.streaming.bidding import auction_at_fixed_prices
from bidwright.streaming.runner import AUTO, RunMode, StreamJob, run_in_order


class LedgerTables:
    """A job's `ledger` table, seeded from `initial_df`, and the `balances` table derived from it."""

    def __init__(self, job: StreamJob, initial_df: DataFrame) -> None:
        self.ledger = AppendTable(
            job.spark,
            job.path("ledger"),
            f"{schemas.TABLE_SCHEMAS['winning_bids']}, msg_id bigint",
        )
        schema = "pid string, n_old bigint, n_new bigint, cost double"
        self.balances = KeyedTable(job.spark, job.path("balances"), schema, ["pid"])
        self.ledger.append(initial_df.to(self.ledger.schema), 0)
        self._refresh_balances()

    def land(self, winners: DataFrame) -> None:
        """Append winning bids that are not yet in the ledger, deduplicating on the event's `msg_id` and `ts`.

        A part's number is at least its latest epoch second, so parts too old to hold a duplicate are skipped.
        """
        epoch = F.unix_seconds("ts")
        start, end = winners.agg(F.min(epoch), F.max(epoch)).collect()[0]
        dedup_keys = ["msg_id", "ts"]
        recent = self.ledger.read_after(max(start - 1, 0))
        new_wins = winners.dropDuplicates(dedup_keys).join(
            recent.filter(epoch.between(start, end)), dedup_keys, "anti"
        )
        self.ledger.append(new_wins, max(self.ledger.numbers()[-1] + 1, end))
        self._refresh_balances()

    def _refresh_balances(self) -> None:
        """Read the unprocessed ledger parts and merge them into the balances."""

        def aggregate_balances(df: DataFrame) -> DataFrame:
            counts = [F.sum(name).alias(name) for name in ("n_old", "n_new")]
            return df.groupBy("pid").agg(*counts, total("cost").alias("cost"))

        pending = self.ledger.read_after(self.balances.version())
        entries = pending.selectExpr(
            "pid",
            "bigint(msg_id IS NULL) AS n_old",
            "1 - n_old AS n_new",
            "price AS cost",
        )
        self.balances.merge(entries, aggregate_balances, self.ledger.numbers()[-1])


def land_winning_bids_job(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Auction the events and append each winning bid to a copy of the ledger exactly once, even if republished.

    The `auction` stage publishes to a topic; the `landing` stage consumes it and maintains `ledger` and `balances`.
    Returns the initial ledger row count, the appended row count and their combined cost per product.
    """
    inputs = Inputs(spark, data)
    root = resolve_output_folder(spark, out_dir)
    mode = mode.writing_to(out_dir)
    auction_job = StreamJob(spark, f"{root}/auction", mode)
    landing_job = StreamJob(spark, f"{root}/landing", mode)
    topic = auction_at_fixed_prices(auction_job, inputs).topic
    tables = LedgerTables(landing_job, inputs.wins())
    published = parse_payloads(
        topic.stream(mode.batch_limit), schemas.WINNER_SCHEMA
    ).withColumnRenamed("arrived", "landed")
    landing_job.writes(published, lambda winners, _: tables.land(winners)).takes_over(
        topic
    )
    run_in_order([auction_job], [landing_job])
    return tables.balances.read()


def revenue_hourly_stream(
    spark: SparkSession,
    data: Locations,
    out_dir: str | None = None,
    mode: RunMode = AUTO,
) -> DataFrame:
    """Maintain win counts and revenue per state and nearest hour in `revenue`. Late wins update their own hour.

    `n_late` counts wins that landed after their billing hour closed, which happens 30 minutes past the hour.
    """
    inputs = Inputs(spark, data)
    job = StreamJob(spark, out_dir, mode)
    profiles = LookupTable(inputs.profiles(), "uid")
    schema = "state string, ts timestamp, cnt bigint, cost double, n_late bigint"
    table = KeyedTable(spark, job.path("revenue"), schema, ["state", "ts"])

    def aggregate_revenue(df: DataFrame) -> DataFrame:
        counts = [F.sum(name).alias(name) for name in ("cnt", "n_late")]
        return df.groupBy(*table.key).agg(*counts, total("cost").alias("cost"))

    def merge_batch(wins: DataFrame, batch_id: int) -> None:
        enriched = profiles.join(wins, "left").select(
            "state", billing_hour(), "price", "landed"
        )
        is_late = F.col("landed") >= shift_time("ts", HOUR // 2)
        entries = enriched.withColumns(
            {
                "cnt": F.lit(1),
                "cost": finite_or_null(F.col("price")),
                "n_late": is_late.cast("int"),
            }
        )
        table.merge(aggregate_revenue(entries), aggregate_revenue, batch_id)

    job.writes(inputs.stream("winning_bids", mode.batch_limit), merge_batch).run()
    return table.read()
