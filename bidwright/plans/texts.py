"""Text reports on user messages and ad descriptions, both embedded with the same word model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import total
from bidwright.functions.times import BATCH_SECONDS, HOUR, floor_time, nearest_time
from bidwright.functions.vectors import cosine, divide_vector, vector_sum
from bidwright.operators.auction import auction_order, rank_value
from bidwright.operators.catalogue import EVENT_THRESHOLD, Catalogue
from bidwright.operators.embedding import embed_products, split_words
from bidwright.operators.joins import LookupTable
from bidwright.operators.ranking import first_per_group
from bidwright.sources import decode, models
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import materialize, resolve_output_folder
from bidwright.storage.tables import store


def message_mean_vectors(spark: SparkSession, data: Locations) -> DataFrame:
    """Average each message's in-vocabulary word vectors, so that long and short messages have equal weight."""
    inputs = Inputs(spark, data)
    messages = inputs.messages().select(
        "msg_id", "uid", "words", F.size("words").alias("length")
    )
    return (
        inputs.word_model()
        .embed_each(messages)
        .filter(F.col("n_words") > 0)
        .select(
            "msg_id",
            "uid",
            F.col("n_words").alias("n_known"),
            (F.col("length") - F.col("n_words")).alias("n_unknown"),
            divide_vector("vec", "n_words").alias("vec"),
        )
    )


def message_state_index(spark: SparkSession, data: Locations) -> DataFrame:
    """Score each product's popularity by nearest hour and state, using the state reported in each message."""
    inputs = Inputs(spark, data)
    group_keys = [nearest_time("ts", HOUR).alias("ts"), F.upper("state").alias("code")]
    traffic = (
        inputs.word_model()
        .embed_each(inputs.messages().select("msg_id", *group_keys, "words"))
        .filter(F.col("n_words") > 0)
        .groupBy("ts", "code")
        .agg(F.count("*").alias("n_messages"), vector_sum().alias("vec"))
    )
    return (
        inputs.catalogue()
        .score_all(traffic)
        .select("pid", "code", "ts", "n_messages", "score")
    )


def product_top_audience(
    spark: SparkSession, data: Locations, k: int = 100
) -> DataFrame:
    """Return the top `k` users per product by message similarity, with their states."""
    inputs = Inputs(spark, data)
    user_vectors = inputs.word_model().embed(inputs.messages(), ["uid"]).drop("n_words")
    audience = inputs.catalogue().best_rows(user_vectors, k)
    return audience.join(inputs.profiles(), "uid", "left").select(
        "pid", "place", "uid", "state", "score"
    )


def hourly_funnel(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute funnel counts per arrival hour to show where traffic drops off.

    The stages are raw rows, valid messages, messages with an in-vocabulary word, (batch, user) groups, groups
    matching at least one product, and groups that an advertiser wins at the stored bid prices.
    """
    inputs = Inputs(spark, data)
    batch = floor_time("arrived", BATCH_SECONDS).alias("batch")
    decoded = decode.decode_messages(inputs.feed("tweet_feed")).select(
        "msg_id", batch, "uid", "words"
    )
    user_batches = materialize(
        inputs.word_model()
        .embed_each(decoded)
        .groupBy("batch", "uid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("uid").alias("n_valid"),
            F.count_if(F.col("n_words") > 0).alias("n_vectorized"),
            vector_sum().alias("vec"),
        )
    )
    hour = floor_time("batch", HOUR).alias("hour_start")
    has_vector = F.col("n_vectorized") > 0
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_valid", "n_vectorized")
    ]
    upper_funnel = user_batches.groupBy(hour).agg(
        *sum_exprs, F.count_if(has_vector).alias("n_groups")
    )

    candidates = inputs.catalogue().above(
        user_batches.filter(has_vector).select("batch", "uid", "vec"), EVENT_THRESHOLD
    )
    priced_candidates = LookupTable(
        inputs.prices().filter(F.col("bid_price") > 0), "pid"
    ).join(candidates, "left")
    auction_entries = priced_candidates.withColumn("rank_value", rank_value())
    lower_funnel = (
        first_per_group(
            auction_entries, ["batch", "uid"], auction_order(computed_scores=True)
        )
        .groupBy(hour)
        .agg(
            F.count("*").alias("n_events"),
            F.count("bid_price").alias("n_won"),
            total("bid_price").alias("revenue"),
        )
    )
    return upper_funnel.join(lower_funnel, "hour_start", "left").fillna(0)


def vocabulary_gaps(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each out-of-vocabulary word in the messages with its usage counts and first-seen timestamp."""
    inputs = Inputs(spark, data)
    occurrences = inputs.messages().select(
        "uid", "ts", "words", F.posexplode_outer("words").alias("position", "word")
    )
    unknown_words = LookupTable(inputs.vocabulary().select("word"), "word").join(
        occurrences.filter(F.isnotnull("word")), "anti"
    )
    is_first_in_message = (
        F.array_position("words", F.col("word")) == F.col("position") + 1
    )
    return unknown_words.groupBy("word").agg(
        F.count("*").alias("n_uses"),
        F.count_if(is_first_in_message).alias("n_messages"),
        F.count_distinct("uid").alias("n_users"),
        F.min("ts").alias("first_ts"),
    )


def ad_text_vectors(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Build product vectors from the ad texts, write them to `product_file` and compare them with the catalogue.

    The file format cannot represent product IDs containing whitespace, so those products are returned but not written.
    """
    inputs = Inputs(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    product_vectors = materialize(
        embed_products(inputs.table("ad_texts"), inputs.word_model())
    )
    store(
        product_vectors.filter(models.is_valid_line_key("pid")).select(
            models.format_space_delimited_line("pid")
        ),
        f"{output_path}/product_file",
        "text",
    )
    return product_vectors.join(
        inputs.products().toDF("pid", "listed"), "pid", "left"
    ).select("pid", "n_words", "vec", cosine("vec", "listed").alias("catalogue_score"))


def ad_text_matching(
    spark: SparkSession, data: Locations, threshold: float = EVENT_THRESHOLD
) -> DataFrame:
    """Match each message to the ad with the most similar description, if it scores above `threshold`."""
    inputs = Inputs(spark, data)
    word_model = inputs.word_model()
    ads = inputs.table("ad_texts").select(
        "ad_id", "pid", split_words("ad_text").alias("words")
    )
    message_vectors = word_model.embed_each(
        inputs.messages().select("msg_id", "uid", "words")
    ).drop("n_words")
    best_matches = Catalogue(word_model.embed_each(ads).drop("n_words")).best_items(
        message_vectors, ["msg_id"], 1, above=threshold
    )
    return best_matches.select("msg_id", "uid", "ad_id", "pid", "score")


def approx_detect_events(
    spark: SparkSession,
    data: Locations,
    threshold: float = EVENT_THRESHOLD,
    reach: float = 0.6,
) -> DataFrame:
    """Find products similar to each message with an approximate search that scores only nearby catalogue entries.

    Scores are exact and there are no false positives. A `reach` below 1 may reduce recall.
    """
    inputs = Inputs(spark, data)
    message_vectors = inputs.word_model().embed_each(
        inputs.messages().select("msg_id", "words")
    )
    return inputs.catalogue().nearby_above(
        message_vectors.drop("n_words"), threshold, reach
    )
