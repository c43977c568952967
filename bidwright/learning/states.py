"""Prediction of a user's state from the words in their messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidwright.operators.joins import LookupTable, find_hot_keys, salted_join
from bidwright.operators.ledger import with_state
from bidwright.operators.ranking import first_per_group
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

# Labelled users are held out as a test set if the MD5 digest of their ID starts with one of these digits.
HOLDOUT_DIGITS = ["0", "1", "2"]

# Only the part of a word's log-likelihood ratio above this threshold counts as evidence for a state.
# About 1 in 30,000 (word, state) pairs exceeds it by chance.
MIN_EVIDENCE = 8.0


def state_from_words(spark: SparkSession, data: Locations) -> DataFrame:
    """Predict the state of each unlabelled or held-out sender; `known_state` is the ground truth.

    Most words carry no location signal, and their noise would outweigh the few that do. The model therefore
    keeps only words that are significantly overrepresented among a state's users. It predicts the state with
    the highest evidence plus log prior, defaulting to the most common state for users with no informative words.
    """
    inputs = Inputs(spark, data)
    user_words = (
        inputs.messages()
        .select("uid", F.explode_outer("words").alias("word"))
        .distinct()
    )
    labelled_df = with_state(user_words, inputs.profiles().filter(F.col("state") != ""))
    is_training = F.isnotnull("state") & ~F.substring(F.md5("uid"), 1, 1).isin(
        HOLDOUT_DIGITS
    )
    word_usage = materialize(labelled_df.withColumn("is_training", is_training))
    train_df = word_usage.filter("is_training")
    inference_df = word_usage.filter("NOT is_training")

    states = materialize(
        train_df.groupBy("state").agg(
            F.log(F.count_distinct("uid")).alias("prior"),
            F.count("word").alias("volume"),
        )
    )
    most_common_state = F.min_by("state", F.struct(-F.col("prior"), "state"))
    default_state, default_prior, volume = states.agg(
        most_common_state, F.max("prior"), F.sum("volume")
    ).collect()[0]
    informative_words = _select_informative_words(
        train_df, states.withColumn("share", F.try_divide("volume", F.lit(volume)))
    )

    words = inference_df.select("uid", F.col("state").alias("known_state"), "word")
    matched_df = salted_join(
        words, informative_words, ["word"], find_hot_keys(words, ["word"])
    )
    fallback_df = words.withColumns(
        {
            "state": F.lit(default_state).cast("string"),
            "prior": F.lit(default_prior),
            "evidence": F.lit(0.0),
        }
    )
    score = (F.sum("evidence") + F.max("prior")).alias("support")
    candidates = (
        matched_df.unionByName(fallback_df)
        .groupBy("uid", "known_state", "state")
        .agg(score)
    )
    predictions = first_per_group(candidates, ["uid"], [F.desc("support"), "state"])
    return predictions.select(
        "uid", "known_state", F.col("state").alias("predicted_state")
    )


def _select_informative_words(train_df: DataFrame, states: DataFrame) -> DataFrame:
    counts = (
        train_df.filter(F.isnotnull("word"))
        .groupBy("word", "state")
        .agg(F.count("*").alias("observed"))
    )
    observed = F.col("observed")
    expected = F.col("expected")
    return (
        LookupTable(states, "state")
        .join(counts)
        .withColumn(
            "expected",
            F.sum(observed).over(Window.partitionBy("word")) * F.col("share"),
        )
        .withColumn(
            "evidence",
            observed * F.log(observed / expected)
            - (observed - expected)
            - MIN_EVIDENCE,
        )
        .filter((observed > F.greatest(expected, F.lit(1))) & (F.col("evidence") > 0))
        .select("word", "state", "prior", "evidence")
    )
