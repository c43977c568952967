"""Queries that run each operator with its production settings on a full table in the `data` directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm import warc
from bidwright.llm.bpe import audit_encoding
from bidwright.llm.byte_network import ByteNetwork
from bidwright.llm.jaccard import JaccardJoin
from bidwright.llm.language_model import score_documents
from bidwright.llm.mixing import plan_mix
from bidwright.llm.neighbours import NeighbourIndex
from bidwright.llm.quality_model import score_quality, train_quality_model
from bidwright.llm.quality_rules import apply_quality_rules
from bidwright.llm.sharding import assign_shards
from bidwright.llm.substrings import remove_repeated_passages
from bidwright.storage.scratch import resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 40

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the `data` directory."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the vocabulary with end-of-word markers under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `n_folds` equals `fold`. Null ids match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def fit_quality_classifier(spark: SparkSession, data: str) -> ByteNetwork:
    """Train a classifier for `labels.quality`, holding out a quarter of the documents."""
    labels = (
        read_table(spark, data, "labels")
        .filter(~in_fold(2, 4))
        .select("doc_id", F.col("quality").alias("label"))
    )
    return train_quality_model(read_table(spark, data, "documents"), labels)


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Remove repeated 20-grams and return each document's total and removed word counts and remaining-text digest."""
    deduped = remove_repeated_passages(_texts(spark, data), keep_layout=False)
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    scored = score_quality(_texts(spark, data), fit_quality_classifier(spark, data))
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Plan a corpus-sized mix and return each document's sampled word count, with its source's size and target."""
    plan = plan_mix(read_table(spark, data, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def warc_round_trip(
    spark: SparkSession, data: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, normalise the archives, and summarise each page read back through the index."""
    folder = resolve_output_folder(spark, out_dir)
    archives = warc.write_archives(
        read_table(spark, data, "pages"), f"{folder}/monolithic"
    )
    pages = warc.read_pages(warc.normalise_archives(archives, f"{folder}/indexed"))
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    return pages.select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def balanced_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and colocating identical texts.

    Texts are ordered by hash, so every shard is a random sample of the corpus.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, data, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        docs, N_SHARDS, F.col("size"), F.col("text_hash"), [F.col("doc_id")]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return audit_encoding(
        _texts(spark, data), tokenizer_file or default_tokenizer()
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Search all embeddings for the five approximate nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data, "embeddings")
    return NeighbourIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model and unigram baseline trained on a 90% split."""
    scores = score_documents(_texts(spark, data), trains=~in_fold(0, 10))
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_rule_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and compression metrics."""
    results = apply_quality_rules(_texts(spark, data)).drop("text")
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading, *results.drop(*leading).columns)


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id of its connected component (Jaccard >= 0.8)."""
    return JaccardJoin(_texts(spark, data)).groups().drop("text")


def _texts(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "documents").select("doc_id", "text")
