"""Auction ranking: the highest affinity score times bid wins, with ties broken by the smallest product id."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwright.operators.as_of import History, as_of_join
from bidwright.operators.joins import LookupTable
from bidwright.operators.kernels import Timeline, select_top_candidates
from bidwright.operators.ranking import score_desc, first_per_group

_MIN_TIMESTAMP = "0001-01-01T00:00:00Z"


def explode_candidates(events: DataFrame) -> DataFrame:
    """Explode each event into one row per candidate, with its `pid` and `score`."""
    return (
        events.select("*", F.inline_outer("candidates"))
        .filter(F.isnotnull("pid"))
        .drop("candidates")
    )


def rank_value() -> Column:
    """Return the ranking value, score times bid. A candidate is eligible only if this is positive."""
    return F.col("score") * F.col("bid_price")


def filter_eligible_candidates(candidates: DataFrame) -> DataFrame:
    """Add `rank_value` and keep the candidates for which it is positive."""
    return candidates.withColumn("rank_value", rank_value()).filter(
        F.col("rank_value") > 0
    )


def auction_order(computed_scores: bool = False) -> list[Column]:
    """Return the sort order for an auction's candidates, winner first.

    Scores read from a feed are compared exactly. With `computed_scores`, values are compared at a fixed
    number of decimal places to tolerate floating-point summation error.
    """
    return [
        score_desc("rank_value") if computed_scores else F.desc("rank_value"),
        F.asc("pid"),
    ]


def select_winners(
    candidates: DataFrame, auction_keys: Sequence[str], computed_scores: bool = False
) -> DataFrame:
    """Return the winning candidate, if any, of each auction identified by `auction_keys`."""
    return first_per_group(
        filter_eligible_candidates(candidates),
        auction_keys,
        auction_order(computed_scores),
    )


def latest_by_arrival(value: Column | str) -> Column:
    """Return an aggregate that selects `value` from the last row in arrival order."""
    return F.max_by(value, F.struct("arrived", "msg_id"))


def latest_by_event_time(value: Column | str) -> Column:
    """Return an aggregate that selects the latest `value` by event time, breaking ties by latest arrival."""
    return F.max_by(value, F.struct("ts", "arrived", "msg_id"))


def with_effective_price(
    df: DataFrame, price_changes: DataFrame, opening_prices: DataFrame
) -> DataFrame:
    """Add the `bid_price` of each row's `pid` as of its `ts`, and the product's `opening_price`.

    `price_changes` has one `bid_price` per `pid` and `ts`. Before a product's first change, its price
    falls back to `opening_prices`. `df` and `price_changes` are read more than once.
    """
    opening_lookup = LookupTable(
        opening_prices.select("pid", F.col("bid_price").alias("opening_price")), "pid"
    )
    priced = opening_lookup.join(
        as_of_join(df, price_changes, "pid", "ts", "bid_price"), "left"
    )
    return priced.withColumn("bid_price", F.coalesce("bid_price", "opening_price"))


def shortlist_candidates(
    events: DataFrame, price_changes: DataFrame, opening_prices: DataFrame
) -> DataFrame:
    """Return candidates with their effective `bid_price`, including all that `select_winners` could pick.

    Prices are resolved as in `with_effective_price`. If they can be broadcast, events are priced map-side and
    clearly outbid candidates are pruned before being expanded into rows.
    """
    initial_prices = opening_prices.select(
        "pid", F.lit(_MIN_TIMESTAMP).cast("timestamp").alias("ts"), "bid_price"
    ).dropna()
    price_history = price_changes.select(initial_prices.columns).union(initial_prices)
    if not (
        broadcast_prices := History(
            events, price_history, "pid", "ts", "bid_price"
        ).broadcast()
    ):
        return with_effective_price(
            explode_candidates(events), price_changes, opening_prices
        ).drop("opening_price")

    def shortlist_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            select_top_candidates(batch, Timeline(*broadcast_prices.value))
            for batch in batches
        )

    return events.mapInArrow(
        shortlist_batches,
        StructType(list(explode_candidates(events).schema)).add("bid_price", "double"),
    )
