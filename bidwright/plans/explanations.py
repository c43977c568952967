"""Explain scores and charges through variance decomposition, window backtesting and word-level attribution."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import HOUR, MINUTE, TEN_MINUTES, batch_end, nearest_time
from bidwright.functions.vectors import (
    DIMENSIONS,
    cosine,
    dot,
    is_nonzero,
    vector_mean,
    vector_sum,
)
from bidwright.operators.auction import select_winners
from bidwright.operators.catalogue import EVENT_THRESHOLD
from bidwright.operators.embedding import Vocabulary, normalise_vectors
from bidwright.operators.joins import LookupTable
from bidwright.operators.ledger import with_state
from bidwright.operators.linear import gram_matrix, times_matrix
from bidwright.operators.trailing import trailing_sums
from bidwright.session import create_small_df
from bidwright.sources.decode import evaluate_once
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

FACTORS = {"when": "hour", "where": "state", "whom": "uid"}
WINDOW_LENGTHS = (10, 30, MINUTE, TEN_MINUTES, HOUR)

# Variances below this are floating-point noise, so their explained shares are left null.
_MIN_VARIANCE = 1e-12


def affinity_variance_explained(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the share of each product's affinity variance explained separately by hour, state and user.

    `adjusted_share` corrects for the variance that the number of groups would explain by chance. Scores are linear
    in the normalised tick vector, so all variances are derived from a few 10x10 matrices without scoring any ticks.
    """
    inputs = Inputs(spark, data)
    ticks_with_state = with_state(normalise_vectors(inputs.ticks()), inputs.profiles())
    ticks = materialize(
        ticks_with_state.select(
            nearest_time("ts", HOUR).alias("hour"), "state", "uid", "vec"
        )
    )
    n_ticks, mean = ticks.agg(F.count("*"), vector_mean()).first()
    products = normalise_vectors(inputs.products()).filter(F.lit(n_ticks > 0))

    def multiply_by_covariance(group_means: DataFrame) -> tuple[Column, int]:
        """Return the product vector multiplied by the covariance of the group means, and the number of groups."""
        centred = [
            (F.col("vec")[i] - (mean[i] or 0.0)) * F.sqrt("n")
            for i in range(DIMENSIONS)
        ]
        moments = gram_matrix(
            group_means, F.array(*centred, F.lit(1.0)), DIMENSIONS + 1
        )
        return times_matrix(F.col("vec"), moments[:-1, :-1] / max(n_ticks, 1)), int(
            np.rint(moments[-1, -1])
        )

    factor_cols = []
    for factor, key in FACTORS.items():
        between_group_vec, n_groups = multiply_by_covariance(
            ticks.groupBy(key).agg(vector_mean().alias("vec"), F.count("*").alias("n"))
        )
        factor_cols += [F.lit(factor), F.lit(n_groups).cast("long"), between_group_vec]
    stats = products.withColumn(
        "overall", multiply_by_covariance(ticks.withColumn("n", F.lit(1)))[0]
    )
    stats = stats.select(
        "*",
        F.stack(F.lit(len(FACTORS)), *factor_cols).alias(
            "factor", "n_groups", "explained"
        ),
    )
    variance = F.greatest(dot("vec", "overall"), F.lit(0.0))
    n = F.lit(n_ticks).cast("long")
    share = F.when(variance >= _MIN_VARIANCE, dot("vec", "explained") / variance)
    adjusted_share = 1 - (1 - share) * F.try_divide(n - 1, n - F.col("n_groups"))
    metric_cols = {
        "n_ticks": n,
        "n_groups": F.col("n_groups"),
        "variance": variance,
        "share": share,
    }
    return stats.withColumns(metric_cols).select(
        "pid", "factor", *metric_cols, adjusted_share.alias("adjusted_share")
    )


def window_length_backtest(
    spark: SparkSession, data: Locations, threshold: float = EVENT_THRESHOLD
) -> DataFrame:
    """Compare window lengths by how well each trailing window's summed ticks predict the user's next tick.

    A tick is evaluated only if its window sums to a nonzero vector. `n_close` counts scores above `threshold`,
    and `avg_user_score` weights all users equally.
    """
    ticks = materialize(
        Inputs(spark, data).ticks().filter(is_nonzero()).select("uid", "ts", "vec")
    )
    window_vectors = materialize(
        trailing_sums(ticks, WINDOW_LENGTHS)
        .filter(is_nonzero())
        .withColumnRenamed("vec", "past")
    )
    scored_ticks = evaluate_once(
        ticks.join(window_vectors, ["uid", "ts"]), score=cosine("vec", "past")
    )
    per_user = scored_ticks.groupBy("window_s", "uid").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("score") > threshold).alias("n_close"),
        F.sum("score").alias("scores"),
    )
    all_lengths = create_small_df(
        spark, [(n, 0, 0) for n in WINDOW_LENGTHS], "window_s int, n long, n_close long"
    )
    return (
        per_user.unionByName(all_lengths, allowMissingColumns=True)
        .groupBy("window_s")
        .agg(
            F.sum("n").alias("n_tested"),
            F.count("uid").alias("n_users"),
            F.sum("n_close").alias("n_close"),
            F.try_divide(F.sum("scores"), F.sum("n")).alias("avg_score"),
            F.avg(F.try_divide("scores", "n")).alias("avg_user_score"),
        )
    )


def word_revenue_attribution(
    spark: SparkSession, data: Locations, threshold: float = EVENT_THRESHOLD
) -> DataFrame:
    """Attribute each product's ad revenue, at the stored prices, to the words that triggered its wins.

    A win's price is split across the words in the user's batch in proportion to their projection onto the product
    vector. A negative projection gives a negative share. Messages are joined to wins before being exploded into
    words, which avoids shuffling a vector per word.
    """
    inputs = Inputs(spark, data)
    auction_keys = ["uid", "ts"]
    messages = materialize(
        inputs.messages().select("uid", batch_end("arrived").alias("ts"), "words")
    )
    vocabulary = materialize(inputs.vocabulary())
    embeddings = Vocabulary(vocabulary).embed_each(messages).filter("n_words > 0")
    batch_vectors = (
        embeddings.groupBy(auction_keys)
        .agg(vector_sum().alias("vec"))
        .withColumn("whole", F.col("vec"))
    )
    candidates = LookupTable(inputs.prices(), "pid").join(
        inputs.catalogue().above(batch_vectors, threshold)
    )
    products = LookupTable(
        materialize(normalise_vectors(inputs.products()).toDF("pid", "towards")), "pid"
    )
    projection = dot("whole", "towards").alias("along")
    offers = products.join(candidates).select(
        *auction_keys, "pid", "score", "bid_price", projection
    )
    wins = materialize(
        select_winners(offers, auction_keys, computed_scores=True).drop(
            "score", "rank_value"
        )
    )
    word_counts = (
        messages.join(wins, auction_keys)
        .withColumn("word", F.explode("words"))
        .groupBy(*wins.columns, "word")
        .count()
    )
    share = F.col("count") * dot("vec", "towards") / F.col("along")
    return (
        products.join(LookupTable(vocabulary, "word").join(word_counts))
        .groupBy("pid", "word")
        .agg(
            F.count("*").alias("n_wins"),
            F.sum("count").alias("n_uses"),
            F.sum(share * F.col("bid_price")).alias("revenue"),
        )
    )
