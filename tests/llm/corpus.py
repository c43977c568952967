"""Helpers for building and loading small test corpora. All texts defined here are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bidwright.session import create_small_df

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Äpfel\xa0und ÉCLAIRS 日本語 😀 é\x00x",
    "x" * 70_000,
    "again " * 300,
]

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = [
    "key",
    "digest",
    "node",
    "size",
    "doc",
    "row",
    "group",
    "offset",
    "cell",
    "identity",
    "a.b",
    "c`d e",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_df(spark, rows, schema=TEXT_SCHEMA, partitions=3, also=()):
    """Create a repartitioned DataFrame with extra columns for detecting name collisions."""
    df = create_small_df(spark, rows, schema).repartition(partitions)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*COLLIDING_COLUMNS, *also)
            if name not in df.columns
        }
    )


def assert_extra_columns_preserved(rows, *excluded):
    assert rows and all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in excluded
    )


def get_sample_folder(scale_factor="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_sample_rows(table_name, scale_factor="sf0.001"):
    return pq.read_table(
        f"{get_sample_folder(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def write_arrow_tables(folder, **tables):
    """Write each Arrow table or column mapping to `<folder>/<name>.parquet`, the layout the queries expect."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(folder) / f"{name}.parquet")
    return str(folder)
