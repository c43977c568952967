"""Frequency capping: after winning for a user, a product is blocked from that user's auctions for the cap window."""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.times import MICROS_PER_SECOND, floor_time, shift_time
from bidwright.operators.joins import LookupTable, find_hot_keys, with_shard_count
from bidwright.operators.kernels import first_unblocked
from bidwright.operators.ranking import top_per_group
from bidwright.storage.scratch import materialize

COLUMNS = ["msg_id", "uid", "arrived", "pid", "bid_price"]


def apply_frequency_cap(
    candidates: DataFrame, prior_wins: DataFrame, cap_seconds: int
) -> DataFrame:
    """Return the winners among `candidates`, given the `prior_wins` from the preceding `cap_seconds`.

    Each auction depends on the user's earlier ones, so auctions that the cap can affect are replayed in order,
    in one streaming pass that keeps one timestamp per product. Users with too many candidates for one task
    are first pruned, in parallel, to the candidates that can still win.
    """
    hot_keys = find_hot_keys(candidates, ["uid"])
    if hot_keys is None:
        return _replay(candidates, prior_wins, cap_seconds)
    candidates, prior_wins = (
        with_shard_count(df, ["uid"], hot_keys) for df in (candidates, prior_wins)
    )
    is_hot = F.col("n_shards") > 1
    non_hot_wins = _replay(
        candidates.filter(~is_hot), prior_wins.filter(~is_hot), cap_seconds
    )
    hot_wins_by_period = _replay_pruned(
        candidates.filter(is_hot),
        prior_wins.filter(is_hot).select(COLUMNS),
        cap_seconds,
    )
    return reduce(DataFrame.union, hot_wins_by_period, non_hot_wins)


def _replay(
    candidates: DataFrame, prior_wins: DataFrame, cap_seconds: int
) -> DataFrame:
    """Replay each user's auctions in arrival order and return the winners.

    Prior wins are included as single-candidate auctions to restore the cap state.

    A candidate can be blocked only if its product competed for the same user within the preceding cap window,
    so each ranking is truncated after the first candidate that did not. An auction skips the replay if its
    top product has no other entry for that user within the cap window before or after it.
    """
    cap_micros = cap_seconds * MICROS_PER_SECOND
    entries = candidates.select(*COLUMNS, "rank_value").unionByName(
        prior_wins.select(*COLUMNS), allowMissingColumns=True
    )
    arrival_micros = F.unix_micros("arrived")
    window = Window.partitionBy("uid", "pid").orderBy("arrived", "msg_id")
    candidate = F.struct(
        (-F.col("rank_value")).alias("order"),
        "pid",
        "bid_price",
        F.coalesce(
            arrival_micros - F.lag(arrival_micros).over(window) >= cap_micros,
            F.lit(True),
        ).alias("is_free"),
        F.coalesce(
            F.lead(arrival_micros).over(window) - arrival_micros < cap_micros,
            F.lit(False),
        ).alias("may_block"),
    )
    by_auction = (
        entries.repartition("uid")
        .withColumn("entrant", candidate)
        .groupBy("uid", "arrived", "msg_id")
    )
    auctions = by_auction.agg(F.sort_array(F.collect_list("entrant")).alias("ranking"))
    can_skip_replay = F.expr("ranking[0].is_free AND NOT ranking[0].may_block")
    pruned_ranking = F.expr(
        "slice(ranking, 1, int(array_position(array_append(ranking.is_free, true), true)))"
    )
    to_replay = (
        auctions.filter(~can_skip_replay)
        .withColumn("ranking", pruned_ranking)
        .sortWithinPartitions(auctions.columns[:3])
    )
    resolved = to_replay.mapInArrow(
        partial(first_unblocked, cap_micros), to_replay.schema
    ).union(auctions.filter(can_skip_replay))
    winners = resolved.withColumn("winner", F.col("ranking")[0]).filter(
        "winner.order IS NOT NULL"
    )
    return winners.select("msg_id", "uid", "arrived", "winner.pid", "winner.bid_price")


def _replay_pruned(
    candidates: DataFrame, prior_wins: DataFrame, cap_seconds: int
) -> Iterator[DataFrame]:
    """Yield the winners for each period of `cap_seconds`, in which a product can win at most once per user.

    With n competing products, an unblocked product wins one of the first n auctions it enters, because
    each auction it loses blocks one of the others. Its later entries can therefore be pruned.
    """
    staged = materialize(
        candidates.withColumn(
            "period", F.unix_seconds(floor_time("arrived", cap_seconds))
        ),
        "period",
    )
    last_period_wins = prior_wins.limit(0)
    for period, n_products in (
        staged.groupBy("period")
        .agg(F.count_distinct("pid"))
        .orderBy("period")
        .collect()
    ):
        grouped_wins = prior_wins.unionByName(last_period_wins).groupBy("uid", "pid")
        cap_expiries = LookupTable(
            grouped_wins.agg(
                shift_time(F.max("arrived"), cap_seconds).alias("free_at")
            ),
            "uid",
            "pid",
        )
        unblocked = cap_expiries.join(
            staged.filter(F.col("period") == period), "left"
        ).filter("(free_at > arrived) IS NOT TRUE")
        pruned = top_per_group(
            unblocked, ["uid", "pid"], ["arrived", "msg_id"], n_products
        )
        last_period_wins = materialize(
            _replay(pruned, prior_wins.limit(0), cap_seconds)
        )
        yield last_period_wins
