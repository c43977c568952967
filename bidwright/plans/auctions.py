"""Replay recorded ad events at the stored prices to analyse auction outcomes and simulate alternative rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import HOUR, floor_time
from bidwright.operators.auction import (
    auction_order,
    explode_candidates,
    filter_eligible_candidates,
    rank_value,
    select_winners,
)
from bidwright.operators.joins import LookupTable
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, create_scratch_folder
from bidwright.storage.tables import AppendTable

_BUDGET_DECIMALS = 6


def load_priced_candidates(inputs: Inputs) -> DataFrame:
    """Load the candidates of every valid event with their stored `bid_price`, which may be null."""
    return LookupTable(inputs.prices(), "pid").join(
        explode_candidates(inputs.events()), "left"
    )


def auction_outcomes(spark: SparkSession, data: Locations) -> DataFrame:
    """Count the auctions in which each product won, was outbid or had no usable bid, and how many went unsold."""
    is_eligible = F.isnotnull("rank_value")
    is_winner = F.col("won")
    return (
        load_priced_candidates(Inputs(spark, data))
        .withColumn("rank_value", F.when(rank_value() > 0, rank_value()))
        .withColumns(
            {
                "won": is_eligible & (F.row_number().over(_auction_window()) == 1),
                "unsold": F.first("rank_value").over(_auction_window()).isNull(),
            }
        )
        .groupBy("pid")
        .agg(
            F.count("*").alias("n_chances"),
            F.count_if(is_winner).alias("n_won"),
            F.count_if(is_eligible & ~is_winner).alias("n_outbid"),
            F.count_if(~is_eligible).alias("n_absent"),
            F.count_if("unsold").alias("n_unsold"),
            (F.count_if(is_winner) / F.count("*")).alias("win_rate"),
            total(F.when(is_winner, F.col("bid_price"))).alias("cost"),
        )
    )


def competing_products(spark: SparkSession, data: Locations) -> DataFrame:
    """Count each product's losses per competitor, with the mean bid it would have needed to tie."""
    return (
        filter_eligible_candidates(load_priced_candidates(Inputs(spark, data)))
        .withColumns(
            {
                "rival_pid": F.first("pid").over(_auction_window()),
                "to_beat": F.first("rank_value").over(_auction_window()),
            }
        )
        .filter(F.col("pid") != F.col("rival_pid"))
        .groupBy("pid", "rival_pid")
        .agg(
            F.count("*").alias("n_lost"),
            F.count_distinct("uid").alias("n_users"),
            F.avg(F.col("to_beat") / F.col("score")).alias("level_price"),
        )
    )


def second_price_replay(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute what each winner would pay in a second-price auction: the bid needed to tie the runner-up."""
    return (
        filter_eligible_candidates(load_priced_candidates(Inputs(spark, data)))
        .withColumns(
            {
                "place": F.row_number().over(_auction_window()),
                "runner_up": F.lead("pid").over(_auction_window()),
                "second_price": F.lead("rank_value").over(_auction_window())
                / F.col("score"),
            }
        )
        .filter(F.col("place") == 1)
        .select("msg_id", "pid", "bid_price", "runner_up", "second_price")
    )


def reserve_price_sweep(
    spark: SparkSession, data: Locations, step: float = 1.0, n_steps: int = 64
) -> DataFrame:
    """Compute ads sold, revenue and mean winner affinity when bids below each `reserve` price are rejected.

    The reserves are 0 and the first `n_steps` multiples of `step`; those with no sales are omitted. All are
    evaluated in one pass: a candidate wins at every reserve that its bid meets and no higher-ranked bid does.
    """
    candidates = filter_eligible_candidates(
        load_priced_candidates(Inputs(spark, data))
    ).filter(F.col("bid_price") > 0)
    bid_levels = candidates.withColumn(
        "highest", F.floor(F.least(F.col("bid_price") / step, F.lit(n_steps)))
    )
    max_preceding_level = F.max("highest").over(
        _auction_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    winning_ranges = (
        bid_levels.withColumn("lowest", F.coalesce(max_preceding_level + 1, F.lit(0)))
        .filter("lowest <= highest")
        .groupBy("lowest", "highest")
        .agg(
            F.count("*").alias("n_sold"),
            F.sum("bid_price").alias("revenue"),
            F.sum("score").alias("scores"),
        )
    )
    return (
        winning_ranges.withColumn("level", F.explode(F.sequence("lowest", "highest")))
        .groupBy((F.col("level") * step).alias("reserve"))
        .agg(
            F.sum("n_sold").alias("n_sold"),
            F.sum("revenue").alias("revenue"),
            (F.sum("scores") / F.sum("n_sold")).alias("avg_score"),
        )
    )


def bid_landscape(
    spark: SparkSession, data: Locations, highest_bid: int = 64
) -> DataFrame:
    """Simulate each product's wins, reach and cost at every integer bid up to `highest_bid`, with other bids fixed.

    All trial bids are evaluated in one pass by finding each auction's minimum winning bid; any higher bid also wins.
    """
    offer = F.when(rank_value() > 0, F.struct(rank_value().alias("value"), "pid"))
    full_window = _auction_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    winner, runner_up = (F.nth_value(offer, rank).over(full_window) for rank in (1, 2))
    candidates = load_priced_candidates(Inputs(spark, data)).withColumn(
        "rank_value", offer["value"]
    )
    top_competitor = F.when(winner["pid"] == F.col("pid"), runner_up).otherwise(winner)
    min_bids = candidates.select(
        "pid",
        "uid",
        "score",
        top_competitor.alias("rival"),
        F.lit(1).alias("trial_bid"),
    )
    # Binary search on score * bid, because dividing by the score could round to the wrong side of a tie.
    for bit in reversed(range(highest_bid.bit_length())):
        value_sql = f"score * (trial_bid + {(1 << bit) - 1})"
        win_condition = f"{value_sql} > coalesce(rival.value, 0) OR {value_sql} = rival.value AND pid < rival.pid"
        min_bids = min_bids.withColumn(
            "trial_bid", F.expr(f"trial_bid + if({win_condition}, 0, {1 << bit})")
        )

    per_user = min_bids.groupBy("pid", "uid", "trial_bid").agg(
        F.count("*").alias("n"), F.sum("score").alias("scores")
    )
    is_user_min_bid = F.col("trial_bid") == F.min("trial_bid").over(
        Window.partitionBy("pid", "uid")
    )
    per_bid = per_user.withColumn("is_first", is_user_min_bid).groupBy(
        "pid", "trial_bid"
    )
    marginal_gain = F.struct(
        F.sum("n").alias("n"),
        F.count_if("is_first").alias("users"),
        F.sum("scores").alias("scores"),
    )
    product_gains = per_bid.agg(marginal_gain.alias("gain")).groupBy("pid")
    product_gains = product_gains.agg(
        F.map_from_entries(F.collect_list(F.struct("trial_bid", "gain"))).alias("gains")
    )

    def cumulative_sum(field: str) -> Column:
        bid_window = Window.partitionBy("pid").orderBy("trial_bid")
        return F.coalesce(
            F.sum(F.try_element_at("gains", "trial_bid")[field]).over(bid_window),
            F.lit(0),
        )

    return product_gains.withColumn(
        "trial_bid", F.explode(F.sequence(F.lit(1), F.lit(highest_bid)))
    ).select(
        "pid",
        "trial_bid",
        cumulative_sum("n").alias("n_won"),
        cumulative_sum("users").alias("n_users"),
        (cumulative_sum("n") * F.col("trial_bid")).cast("double").alias("cost"),
        F.try_divide(cumulative_sum("scores"), cumulative_sum("n")).alias("avg_score"),
    )


def budget_capped_replay(
    spark: SparkSession, data: Locations, budget: float = 500.0
) -> DataFrame:
    """Simulate hourly wins and spend per product, excluding advertisers from the hour after they exhaust `budget`.

    Eligibility depends on spend in earlier hours, so hours are replayed sequentially. Candidates are
    partitioned by hour first so that each iteration reads only its own partition.
    """
    if budget <= 0:
        raise ValueError("the budget must be positive")
    hour = F.unix_seconds(floor_time("arrived", HOUR)).alias("hour")
    candidates = filter_eligible_candidates(load_priced_candidates(Inputs(spark, data)))
    staged = materialize(
        candidates.select("msg_id", "pid", "score", "bid_price", hour), "hour"
    )
    schema = "pid string, hour_start timestamp, cnt bigint, cost double, spent double"
    spend_table = AppendTable(spark, create_scratch_folder(spark), schema)

    previous_spend = spend_table.read()
    for batch_id, (hour_start,) in enumerate(
        sorted(staged.select("hour").distinct().collect())
    ):
        capped_products = LookupTable(
            previous_spend.filter(F.round("spent", _BUDGET_DECIMALS) >= budget).select(
                "pid"
            ),
            "pid",
        )
        wins = select_winners(
            capped_products.join(staged.filter(F.col("hour") == hour_start), "anti"),
            ["msg_id"],
        )
        hourly_spend = (
            wins.unionByName(
                previous_spend.select("pid", "spent"), allowMissingColumns=True
            )
            .groupBy("pid", F.timestamp_seconds(F.lit(hour_start)).alias("hour_start"))
            .agg(
                F.count("bid_price").alias("cnt"),
                total("bid_price").alias("cost"),
                (total("spent") + total("bid_price")).alias("spent"),
            )
        )
        previous_spend = spend_table.append(hourly_spend, batch_id)
    return spend_table.read().filter(F.col("cnt") > 0)


def _auction_window() -> WindowSpec:
    return Window.partitionBy("msg_id").orderBy(*auction_order())
