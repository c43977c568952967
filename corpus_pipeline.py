"""From raw documents to token ids: filter, deduplicate, mix and encode. This file belongs to `bidwright.llm`.

Each stage takes the session, the documents that the stage before it kept, and the folder of input tables.
All but the last return the columns of `documents`. Every stage works on whole texts, drops further columns,
and gives no rows for none. A null id, language or source is a value like any other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.bpe import encode_documents
from bidwright.llm.cli import run_from_command_line
from bidwright.llm.frames import working_tables
from bidwright.llm.jaccard import JaccardJoin
from bidwright.llm.mixing import mix_sources
from bidwright.llm.quality_model import score_quality
from bidwright.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer,
    fit_quality_classifier,
    read_table,
)
from bidwright.llm.substrings import remove_repeated_passages

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    return (
        score_quality(docs, fit_quality_classifier(spark, sf_dir))
        .filter("predicted = 1")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Documents with no words are retained, but identical rows are still deduplicated.
    """
    return JaccardJoin(docs.select(DOCUMENT_COLUMNS)).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that duplicates an earlier one.

    Documents that lose all their words are dropped; those that had no words are retained.
    """
    deduped = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample (at most three copies) or downsample documents so each source has its target share of words."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), SOURCE_WEIGHTS)


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `lang`, `source`, `ids` and `n_tokens`. Null text yields no tokens."""
    encoded = encode_documents(docs, default_tokenizer())
    return encoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate stage's output is persisted as Parquet in the shared directory, and its working tables
    are then deleted.
    """
    docs, (*intermediate_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for _, stage in intermediate_stages:
        with working_tables(spark) as persist:
            docs = persist(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    run_from_command_line({"run": run})
