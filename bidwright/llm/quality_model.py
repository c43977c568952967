"""Train a quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.byte_network import ByteNetwork, fit_network
from bidwright.llm.frames import apply_text_udf, with_struct_fields
from bidwright.session import create_small_df


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4096,
    sample_bytes: int = 32 << 20,
    steps: int = 400,
    label_noise: float = 0.03,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the texts in `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Uses a random sample of untruncated texts, limited to `sample_rows` texts and `sample_bytes` bytes, which
    depends only on the input rows and `seed`. `label_noise` is the expected fraction of incorrect labels.
    Null ids, other label values and ids with conflicting labels are excluded. Duplicate rows count once, and other
    columns are ignored. Unless both classes are present, the model predicts the smoothed base rate for every text.
    """
    if not 0 < label_noise < 0.5:
        raise ValueError("label_noise must lie between 0 and 0.5")
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    texts = texts.withColumn("lot", F.xxhash64("doc_id", "text", F.lit(seed)))

    # Sample on sizes alone, so that only the selected texts are shuffled or collected.
    sizes = texts.select("doc_id", "lot", F.length("text").alias("size")).filter(
        F.col("size") <= sample_bytes
    )
    candidates = (
        sizes.distinct()
        .join(mean_labels.filter(F.col("label").isin(0, 1)), "doc_id")
        .orderBy("lot")
        .limit(sample_rows)
    )
    selected, remaining_bytes = [], sample_bytes
    for sample_key, size, label in candidates.select("lot", "size", "label").collect():
        if size <= remaining_bytes:
            selected.append((sample_key, label))
            remaining_bytes -= size
    selected_df = F.broadcast(
        create_small_df(docs.sparkSession, selected, "lot long, label double")
    )
    sample = (
        texts.join(selected_df, "lot")
        .select("lot", "text", "label")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    return fit_network(
        sample["text"].combine_chunks(),
        np.asarray(sample["label"]),
        steps,
        label_noise,
        seed,
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted`: 1 if `score` >= `threshold`, else 0.

    The score depends only on the text, and null text is treated as empty. Rows are scored independently without
    a shuffle, so duplicates get the same score and empty input returns no rows. Other columns are preserved
    unless an output column has the same name.
    """
    score = apply_text_udf(
        "score double",
        lambda texts: [model.probabilities(texts)],
        F.col("text").cast("binary"),
    )
    return with_struct_fields(docs, score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
