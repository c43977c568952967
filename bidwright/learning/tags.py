"""Prediction of interest vectors from legacy interest tags."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.vectors import DIMENSIONS, is_nonzero, vector_mean, vector_sum
from bidwright.learning.states import HOLDOUT_DIGITS
from bidwright.operators.embedding import normalise_vectors, sum_vectors_by
from bidwright.operators.joins import LookupTable
from bidwright.sources.decode import explode_tags
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize

# Smoothing weight: each tag's vector is shrunk towards the global mean as if this many average users also had the tag.
PRIOR_USERS = 1.0


def interests_from_tags(spark: SparkSession, data: Locations) -> DataFrame:
    """Predict interest vectors for tagged users who have none or are held out; `known_vec` is the ground truth.

    A tag's vector is the mean unit vector of the training users who have it, weighted by the tag's share of
    each user's tags. A user's prediction is the mean of their tag vectors, using the global mean for unknown tags.
    """
    inputs = Inputs(spark, data)
    user_tags = explode_tags(
        inputs.table("tag_ticks")
        .select("msg_id", "uid", "topic")
        .filter("uid != ''")
        .distinct()
    )
    tag_counts = materialize(user_tags.groupBy("uid", "tag").count())
    known_vectors = normalise_vectors(
        sum_vectors_by(inputs.ticks(), "uid")
    ).withColumnRenamed("vec", "known_vec")
    is_training = F.isnotnull("known_vec") & ~F.substring(F.md5("uid"), 1, 1).isin(
        HOLDOUT_DIGITS
    )
    users = (
        tag_counts.groupBy("uid")
        .agg(F.sum("count").alias("n_tags"))
        .join(known_vectors, "uid", "left")
    )
    users = materialize(users.withColumn("trains", is_training))

    n_training, mean = (
        users.filter("trains").agg(F.count("*"), vector_mean("known_vec")).first()
    )
    if not n_training:
        return users.select(
            "uid", "known_vec", F.lit(None).cast("array<double>").alias("predicted_vec")
        )
    prior_vec = F.lit(np.array(mean) if any(mean) else np.ones(DIMENSIONS))

    tag_shares = (
        LookupTable(users, "uid")
        .join(tag_counts)
        .withColumn("share", F.col("count") / F.col("n_tags"))
    )
    tag_stats = (
        tag_shares.filter("trains")
        .groupBy("tag")
        .agg(vector_mean("known_vec", "share").alias("vec"), F.sum("share"))
    )
    with_prior = tag_stats.toDF("tag", "vec", "weight").union(
        tag_stats.select("tag", prior_vec, F.lit(PRIOR_USERS))
    )
    model = LookupTable(
        materialize(
            with_prior.groupBy("tag").agg(vector_mean(weight="weight").alias("vec"))
        ),
        "tag",
    )
    tag_vectors = model.join(tag_shares.filter("NOT trains"), "left").withColumn(
        "vec", F.coalesce("vec", prior_vec)
    )
    vector_sums = tag_vectors.groupBy("uid", "known_vec").agg(
        vector_sum(weight="share").alias("vec")
    )
    nonzero_vectors = vector_sums.withColumn(
        "vec", F.when(is_nonzero(), F.col("vec")).otherwise(prior_vec)
    )
    return normalise_vectors(nonzero_vectors).withColumnRenamed("vec", "predicted_vec")
