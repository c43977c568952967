"""Jaccard similarity estimation for large sets using k-minimum-values (KMV) sketches (Beyer et al., 2007)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.operators.joins import LookupTable
from bidwright.operators.ranking import GROUP_LIMIT_SETTING, top_per_group
from bidwright.session import settings
from bidwright.storage.scratch import materialize

# A sketch holds a set's 4096 smallest hashes. At a similarity near 0.1, the standard error is below 0.005.
SKETCH_SIZE = 4096

_MAX_HASH = 2**63 - 1

# Prevents rounding error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


def find_overlapping_sets(memberships: DataFrame, min_jaccard: float) -> DataFrame:
    """Return set pairs (`name_a` < `name_b`) whose estimated Jaccard similarity `share` is at least `min_jaccard`.

    `memberships` has `name` and `member` columns and may contain duplicates. Sets that fit in a sketch are
    compared exactly. Once the sketches are built, the cost is independent of the number of members.
    """
    hashes = memberships.select("name", F.xxhash64("member").alias("hash")).distinct()
    # `horizon` is the inclusive cutoff up to which a sketch contains every hash of its set.
    hash_cutoff = F.when(F.count("*") == SKETCH_SIZE, F.max("hash")).otherwise(
        _MAX_HASH
    )
    sketch_aggs = [
        F.sort_array(F.collect_list("hash")).alias("hashes"),
        hash_cutoff.alias("horizon"),
    ]
    with settings(memberships.sparkSession, {GROUP_LIMIT_SETTING: str(SKETCH_SIZE)}):
        sketches = materialize(
            top_per_group(hashes, ["name"], ["hash"], SKETCH_SIZE)
            .groupBy("name")
            .agg(*sketch_aggs)
        )
    pairs = candidate_pairs(sketches, min_jaccard)
    for side in "ab":
        pairs = LookupTable(
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"name_{side}",
        ).join(pairs)
    intersection_size = F.size(F.array_intersect("hashes_a", "hashes_b"))
    union_sample = F.filter(
        F.array_union("hashes_a", "hashes_b"),
        lambda value: value <= F.least("horizon_a", "horizon_b"),
    )
    similarities = pairs.select(
        "name_a", "name_b", (intersection_size / F.size(union_sample)).alias("share")
    )
    return similarities.filter(F.col("share") >= min_jaccard)


def candidate_pairs(sketches: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs (`name_a` < `name_b`) whose sketches may reach `min_jaccard`. Disjoint sets are never compared.

    Uses prefix filtering. A qualifying pair shares at least `min_jaccard` of each sketch, so a sketch can drop
    its most frequent hashes, up to half of that required overlap, without losing matches. This keeps a member
    of nearly every set from turning the self-join into a cross join.
    """
    entries = sketches.select(
        "name", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")
    )
    shared_entries = LookupTable(
        materialize(entries.groupBy("hash").count().filter("count > 1")), "hash"
    ).join(entries)
    frequency_rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("count"), "hash")
    )
    max_dropped = F.floor(F.ceil(F.col("size") * min_jaccard - _TOLERANCE) / 2)
    ranked = shared_entries.withColumns({"place": frequency_rank, "spare": max_dropped})
    prefixes = materialize(
        ranked.filter("place > spare").select(
            "hash", F.struct("name", "size", "spare").alias("set")
        )
    )
    matches = (
        prefixes.toDF("hash", "a")
        .join(prefixes.toDF("hash", "b"), "hash")
        .filter("a.name < b.name")
    )
    max_overlap = F.col("count") + F.greatest("a.spare", "b.spare")
    candidates = (
        matches.groupBy("a", "b")
        .count()
        .filter(
            max_overlap >= F.greatest("a.size", "b.size") * min_jaccard - _TOLERANCE
        )
    )
    return candidates.selectExpr("a.name AS name_a", "b.name AS name_b")
