"""Mixing sources to target weights by systematic sampling, with built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.llm.frames import join_fields, store
from bidwright.llm.prefix_sums import with_prefix_sums
from bidwright.llm.words import word_count

# Expected copies are summed in these fixed-point units, so that no rounding depends on the partitioning.
_UNIT = 1 << 24


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document of `docs` (`doc_id`, `source`, `text`).

    `weights` is a table of `source` and `weight`, or numbers that are dealt in turn to the sources in code
    point order, null last. The sources divide `share` of all words by weight. A target stops at `max_epochs`
    times its source's size, and the excess goes to the other sources, again by weight.

    Within a source, the documents' expected copies are laid end to end from one random offset, and a
    document is taken once for each integer that its stretch crosses. Its copies are thus its expectation
    rounded up or down. As the documents are laid out by size, a source misses its target by less than its
    longest document. The result depends on the rows and `seed` alone.

    Returns `doc_id`, `source`, `text_hash`, `size` (words), `source_size`, `target` and `copies` per input row.
    A null text has size 0, a null source is a source, and a null id is an id. A source with no words or no
    positive weight is not taken. Repeated rows are drawn one by one. An empty table gives no rows.
    """
    sized = store(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            word_count("text").alias("size"),
        )
    )
    sources = store(
        _with_weights(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    targets = sources.select(
        _source_key(),
        "source_size",
        _compute_target_words(sources, share, max_epochs).alias("target"),
    )

    expected = F.round(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) * _UNIT
    ).cast("long")
    order = [
        F.col("size"),
        F.xxhash64("doc_id", F.lit(seed)),
        F.col("doc_id"),
        F.col("text_hash"),
    ]
    laid_out = with_prefix_sums(
        join_fields(sized, _source_key(), targets),
        {"start": expected},
        order,
        F.col("source"),
    )
    phase = F.pmod(
        F.col("start") + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_UNIT)),
        F.lit(_UNIT),
    )
    return laid_out.withColumn("copies", F.floor((phase + expected) / _UNIT)).drop(
        "start"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """The rows of `docs`, unchanged, each as often as `plan_mix` takes it.

    Rows with equal id, source and text pool their copies, and any one of them stands for the others.
    """
    identity = F.to_json(
        F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    )
    plan = plan_mix(docs, weights, share, max_epochs, seed).filter("copies > 0")
    # Each row of the plan is repeated on its own, so a flood of equal rows never builds one huge array.
    wanted = plan.select(
        F.to_json(F.struct("doc_id", "source", "text_hash")).alias("identity"), "copies"
    )
    distinct = docs.select(
        identity.alias("identity"), F.struct("*").alias("doc")
    ).dropDuplicates(["identity"])
    taken = distinct.join(wanted, "identity")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def _source_key() -> Column:
    """The source inside a struct, where nulls compare as equal."""
    return F.struct("source").alias("key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return join_fields(sources, _source_key(), given).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")
    numbered = with_prefix_sums(
        sources, {"number": F.lit(1)}, [F.col("source").isNull(), F.col("source")]
    )
    cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", cycle[(F.col("number") % len(weights)).cast("int")]
    )


def _compute_target_words(
    sources: DataFrame, share: float, max_epochs: float
) -> Column:
    """Raise the words per unit of weight until what the full sources cannot take is all placed."""
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_full = (F.col("weight") > 0) & (F.col("weight") * level >= limit)
        words, placed, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, limit).otherwise(0.0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        raised = (share * words - placed) / open_weight if open_weight else level
        if raised <= level:
            return F.least(F.col("weight") * level, limit)
        level = raised
