"""Topic modelling of user interests from tag co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.operators.joins import LookupTable
from bidwright.sources.decode import explode_tags
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

# Pseudocount added to each topic, distributed by overall tag frequency, so that no topic is empty.
_PRIOR_COUNT = 0.5


def tag_topic_model(
    spark: SparkSession, data: Locations, k: int = 20, steps: int = 3
) -> DataFrame:
    """Return each tag's `probability` in each of `k` topics, along with its overall frequency `base_share`.

    The model is a mixture of multinomials, fitted by hard EM and initialised from `k` arbitrary users.
    Each iteration assigns every user to the topic that best explains their tags relative to the overall
    frequencies, then re-estimates each topic's tag distribution from its assigned users.
    """
    ticks = (
        Inputs(spark, data)
        .table("tag_ticks")
        .filter(F.col("uid") != "")
        .select("msg_id", "uid", "topic")
        .distinct()
    )
    tag_counts = materialize(
        explode_tags(ticks).groupBy("uid", "tag").agg(F.count("*").alias("n"))
    )

    seed_uids = [
        row.uid
        for row in tag_counts.select("uid")
        .distinct()
        .orderBy(F.xxhash64("uid"))
        .limit(k)
        .collect()
    ]
    initial_topic = (
        F.array_position(F.lit(seed_uids).cast("array<string>"), F.col("uid")) - 1
    )
    topics = _estimate_topics(tag_counts.withColumn("theme", initial_topic), k)
    for _ in range(steps):
        topics = _estimate_topics(
            tag_counts.join(_assign_topics(tag_counts, topics, k), "uid"), k
        )
    return topics.select(
        "tag", "base_share", F.posexplode("shares").alias("theme", "probability")
    ).select("theme", "tag", "base_share", "probability")


def _estimate_topics(assignments: DataFrame, k: int) -> DataFrame:
    """Estimate each tag's overall frequency (`base_share`) and per-topic probabilities (`shares`)."""
    count_exprs = [
        F.expr(f"sum(if(theme = {topic}, n, 0)) AS n{topic}") for topic in range(k)
    ]
    counts = materialize(
        assignments.groupBy("tag").agg(F.sum("n").alias("n"), *count_exprs)
    )
    total_count, *sizes = (size or 0 for size in counts.groupBy().sum().collect()[0])
    shares = [
        f"(n{topic} + {_PRIOR_COUNT}D * base_share) / {size + _PRIOR_COUNT}D"
        for topic, size in enumerate(sizes)
    ]
    with_base_share = counts.withColumn("base_share", F.col("n") / max(total_count, 1))
    return with_base_share.selectExpr(
        "tag", "base_share", f"array({', '.join(shares)}) AS shares"
    )


def _assign_topics(tag_counts: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    log_ratios = topics.selectExpr(
        "tag",
        "transform(shares, share -> ln((share + base_share) / (2 * base_share))) AS gains",
    )
    topic_scores = F.expr(
        f"array({', '.join(f'sum(n * gains[{topic}])' for topic in range(k))}) AS totals"
    )
    user_scores = (
        LookupTable(log_ratios, "tag").join(tag_counts).groupBy("uid").agg(topic_scores)
    )
    return user_scores.selectExpr(
        "uid", "array_position(totals, array_max(totals)) - 1 AS theme"
    )
