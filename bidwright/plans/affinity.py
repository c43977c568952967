"""User-product affinity: ad targeting scores, and the impact of changing detection rules or models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.times import (
    BATCH_SECONDS,
    MINUTE,
    batch_end,
    floor_time,
    is_fresh,
)
from bidwright.functions.vectors import cosine, vector_mean
from bidwright.operators.catalogue import EVENT_THRESHOLD, Catalogue
from bidwright.operators.embedding import sum_vectors_by
from bidwright.sources.inputs import Inputs, Locations
from bidwright.sources.models import CSV_CATALOGUE
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import store


def user_product_scores(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Write the cosine similarity between every user's summed interest vector and every product to `scores`."""
    inputs = Inputs(spark, data)
    # Repartition explicitly: AQE sizes partitions by their input, but each row fans out to one row per product.
    user_vectors = sum_vectors_by(inputs.ticks(), "uid").repartition(
        spark.sparkContext.defaultParallelism, "uid"
    )
    return store(
        inputs.catalogue().score_all(user_vectors),
        f"{resolve_output_folder(spark, out_dir)}/scores",
    )


def user_top_products(spark: SparkSession, data: Locations, k: int = 5) -> DataFrame:
    """Return the `k` products most similar to each user's summed interest vector."""
    inputs = Inputs(spark, data)
    top_products = inputs.catalogue().best_items(
        sum_vectors_by(inputs.ticks(), "uid"), ["uid"], k
    )
    return top_products.select("uid", "place", "pid", "score")


def low_affinity_pairs(
    spark: SparkSession, data: Locations, threshold: float = 0.3
) -> DataFrame:
    """Find poor ad matches: products in the CSV catalogue that score below `threshold`, per user and second.

    Only ticks that were less than a second old at the end of their batch are included.
    """
    inputs = Inputs(spark, data)
    fresh_ticks = inputs.ticks().filter(is_fresh("ts", batch_end("arrived")))
    mean_vectors = fresh_ticks.groupBy("uid", floor_time("ts", 1).alias("ts")).agg(
        vector_mean().alias("vec")
    )
    return (
        inputs.catalogue(CSV_CATALOGUE)
        .below(mean_vectors, threshold)
        .select("uid", "pid", "ts", "score")
    )


def threshold_sweep(
    spark: SparkSession, data: Locations, lowest_pct: int = 80, highest_pct: int = 99
) -> DataFrame:
    """Count the pairs, events, users and products that would be detected at each whole-percent threshold.

    Batches are scored once, at the lowest threshold. A score that passes one threshold passes all lower ones,
    so each pair, event, user and product only needs to be counted at the highest `level` it reaches.
    """
    inputs = Inputs(spark, data)
    batch_vectors = sum_vectors_by(
        inputs.ticks(), "uid", batch_end("arrived").alias("ts")
    )
    score_pct = F.rint(F.col("score") * 100).cast("int")
    level = F.least(
        F.when(F.col("score") > score_pct / 100, score_pct).otherwise(score_pct - 1),
        F.lit(highest_pct),
    )
    pairs = (
        inputs.catalogue()
        .above(batch_vectors, lowest_pct / 100)
        .withColumn("level", level)
    )

    measure_keys = {
        "n_pairs": ["level"],
        "n_events": ["uid", "ts"],
        "n_users": ["uid"],
        "n_products": ["pid"],
    }
    measure = F.coalesce(
        *(
            F.when(F.grouping(keys[-1]) == 0, name)
            for name, keys in measure_keys.items()
        )
    )
    level_counts = (
        pairs.withColumn("reach", F.col("level"))
        .groupingSets(list(measure_keys.values()), "level", "uid", "ts", "pid")
        .agg(
            measure.alias("measure"),
            F.max("reach").alias("reach"),
            F.count("*").alias("n"),
        )
        .groupBy("measure", "reach")
        .agg(
            F.sum(F.when(F.col("measure") == "n_pairs", F.col("n")).otherwise(1)).alias(
                "n"
            )
        )
    )
    threshold_counts = level_counts.select(
        "measure",
        "n",
        F.explode(F.sequence(F.lit(lowest_pct), "reach")).alias("threshold_pct"),
    )
    all_thresholds = spark.range(lowest_pct, highest_pct + 1, 1, 1).selectExpr(
        "int(id) AS threshold_pct"
    )
    return (
        threshold_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(F.when(F.col("measure") == name, F.col("n")).otherwise(0)).alias(
                    name
                )
                for name in measure_keys
            )
        )
    )


def cross_batch_missed_events(
    spark: SparkSession, data: Locations, window_seconds: int = MINUTE
) -> DataFrame:
    """Count the users per product detected by single batches only, by a sliding window only, or by both."""
    inputs = Inputs(spark, data)
    batch_vectors = sum_vectors_by(
        inputs.ticks(), "uid", F.unix_seconds(batch_end("arrived")).alias("end")
    )
    # Emit each batch once on its own and once for every sliding window that contains it.
    window_offsets = [
        (False, 0),
        *((True, offset) for offset in range(0, window_seconds, BATCH_SECONDS)),
    ]
    intervals = [
        F.expr(f"struct({is_sliding} AS sliding, end + {offset} AS end)")
        for is_sliding, offset in window_offsets
    ]
    window_vectors = sum_vectors_by(
        batch_vectors.select("uid", "vec", F.inline(F.array(*intervals))),
        "uid",
        "sliding",
        "end",
    )
    matches = inputs.catalogue().above(window_vectors.drop("end"), EVENT_THRESHOLD)
    by_window = F.col("by_window")
    by_batch = F.col("by_batch")
    return (
        matches.groupBy("pid", "uid")
        .agg(
            F.bool_or("sliding").alias("by_window"),
            F.bool_or(~F.col("sliding")).alias("by_batch"),
        )
        .groupBy("pid")
        .agg(
            F.count_if(by_window & by_batch).alias("n_both"),
            F.count_if(~by_batch).alias("n_sliding_only"),
            F.count_if(~by_window).alias("n_batch_only"),
        )
    )


def catalogue_change_impact(spark: SparkSession, data: Locations) -> DataFrame:
    """Count the users each product would keep, gain and lose by migrating from the CSV to the text catalogue."""
    inputs = Inputs(spark, data)
    old_products = inputs.products(CSV_CATALOGUE)
    new_products = inputs.products()
    versions = old_products.withColumn("is_new", F.lit(False)).union(
        new_products.withColumn("is_new", F.lit(True))
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    audience_changes = (
        Catalogue(versions)
        .above(sum_vectors_by(inputs.ticks(), "uid"), EVENT_THRESHOLD)
        .groupBy("pid", "uid")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy("pid")
        .agg(
            F.count_if(in_old & in_new).alias("n_kept"),
            F.count_if(~in_old).alias("n_gained"),
            F.count_if(~in_new).alias("n_lost"),
        )
    )
    products = old_products.toDF("pid", "old_vec").join(
        new_products.toDF("pid", "new_vec"), "pid", "full"
    )
    count_cols = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_kept", "n_gained", "n_lost")
    ]
    model_score = cosine("old_vec", "new_vec").alias("model_score")
    return products.join(audience_changes, "pid", "left").select(
        "pid", *count_cols, model_score
    )
