"""Embed text with word vectors and aggregate embeddings per user."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from bidwright.functions.vectors import (
    DIMENSIONS,
    divide_vector,
    is_nonzero,
    norm,
    vector_sum,
)
from bidwright.operators.joins import LookupTable
from bidwright.operators.kernels import (
    as_matrix,
    as_vectors,
    coalesce_batches,
    sum_word_vectors,
)
from bidwright.storage.scratch import materialize


class Vocabulary:
    """A word embedding table with one `vec` per `word`. Words match exactly, and every occurrence counts."""

    def __init__(self, entries: DataFrame, bound: DataFrame | None = None) -> None:
        self._lookup = LookupTable(entries.select("word", "vec"), "word", bound=bound)

    def loaded(self) -> "Vocabulary":
        """Eagerly check the vocabulary's size and broadcast it if small, rather than waiting for first use."""
        if self._lookup.is_small:
            _ = self._shared
        return self

    def embed(self, texts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return the vector sum (`vec`) and count (`n_words`) of in-vocabulary `words`, grouped by `keys`.

        Groups with no in-vocabulary words are dropped.
        """
        occurrences = self._lookup.join(
            texts.withColumn("word", F.explode_outer("words"))
        )
        return occurrences.groupBy(*keys).agg(
            vector_sum().alias("vec"), F.count("*").alias("n_words")
        )

    def embed_each(self, texts: DataFrame) -> DataFrame:
        """Replace each row's `words` with the vector sum (`vec`) and count (`n_words`) of its in-vocabulary words.

        The sum may be a zero vector. A broadcastable vocabulary needs no shuffle. A larger one requires a join,
        so rows are first materialized with a unique id to keep duplicates from being merged.
        """
        passthrough = texts.drop("words")
        if not self._lookup.is_small:
            texts_with_id = materialize(
                texts.withColumn("row", F.monotonically_increasing_id())
            )
            occurrences = self._lookup.join(
                texts_with_id.withColumn("word", F.explode_outer("words")), "left"
            )
            vec = F.when(F.count("vec") > 0, vector_sum()).otherwise(
                F.array_repeat(F.lit(0.0), DIMENSIONS)
            )
            by_row = occurrences.groupBy("row", *passthrough.columns)
            return by_row.agg(vec.alias("vec"), F.count("vec").alias("n_words")).drop(
                "row"
            )
        broadcast_vocab = self._shared

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                sums, counts = sum_word_vectors(batch["words"], *broadcast_vocab.value)
                embedded = batch.drop_columns("words").append_column(
                    "vec", as_vectors(sums)
                )
                yield embedded.append_column("n_words", counts)

        schema = (
            StructType(list(passthrough.schema))
            .add("vec", ArrayType(DoubleType()))
            .add("n_words", LongType())
        )
        return texts.mapInArrow(embed_batches, schema)

    @cached_property
    def _shared(self) -> Broadcast:
        entries = self._lookup.table.toArrow()
        vectors = (
            as_matrix(entries["vec"]) if entries.num_rows else np.empty((0, DIMENSIONS))
        )
        return self._lookup.table.sparkSession.sparkContext.broadcast(
            (entries["word"].combine_chunks(), vectors)
        )


def split_words(text: Column | str) -> Column:
    """Split text on runs of spaces, tabs and line breaks."""
    return F.split(text, r"[ \t\r\n]+")


def embed_products(ads: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each product's `vec` and `n_words` across all of its ad texts."""
    return vocabulary.embed(
        ads.filter(F.col("pid") != "").withColumn("words", split_words("ad_text")),
        ["pid"],
    )


def sum_vectors_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and sum `vec` element-wise."""
    return df.groupBy(*keys).agg(vector_sum().alias("vec"))


def normalise_vectors(df: DataFrame) -> DataFrame:
    """Scale `vec` to unit length, dropping rows with a zero vector."""
    with_norm = df.filter(is_nonzero()).withColumn("length", norm())
    return with_norm.withColumn("vec", divide_vector("vec", "length")).drop("length")
