"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from bidwright.storage.scratch import materialize

BROADCAST_BYTES = 64 << 20

# Keys with more rows than this are considered hot and split into shards.
ROWS_PER_SHARD = 2_000_000
_SAMPLED_ROWS_PER_SHARD = 1000


class LookupTable:
    """A lookup table with one row per join key that selects a join strategy based on its size.

    The size is estimated once. Tables up to `BROADCAST_BYTES` are broadcast; larger ones use a shuffle join
    with hot keys salted. `bound` is an optional size proxy: a table at least as large that is cheaper to measure.
    """

    def __init__(
        self, table: DataFrame, *keys: str, bound: DataFrame | None = None
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self._bound = table if bound is None else bound

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return can_broadcast(estimate_size_bytes(self._bound))

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be inner, left, semi or anti."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, find_hot_keys(df, self.keys), how)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return an upper bound on the in-memory size of a DataFrame of string, vector and fixed-width columns."""
    row_size_expr = " + ".join(_field_size_expr(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()[0][0]


def can_broadcast(n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling. Return the `key_hash` and required `n_shards` of each, or None if there are none.

    The result has at most one row per `ROWS_PER_SHARD` input rows and gets a broadcast hint if it is small enough.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARD / ROWS_PER_SHARD)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
    )
    n_shards = (
        F.ceil(F.col("count") / (ROWS_PER_SHARD * fraction))
        .cast("int")
        .alias("n_shards")
    )
    hot_keys = materialize(
        sample_counts.select("key_hash", n_shards).filter("n_shards > 1")
    )
    if not (n_bytes := estimate_size_bytes(hot_keys)):
        return None
    return F.broadcast(hot_keys) if can_broadcast(n_bytes) else hot_keys


def with_shard_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add `n_shards` for each row's key, defaulting to 1 for keys not in `hot_keys`."""
    joined = df.withColumn("key_hash", F.xxhash64(*keys)).join(
        hot_keys, "key_hash", "left"
    )
    return joined.select(
        *df.columns, F.coalesce("n_shards", F.lit(1)).alias("n_shards")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys and replicating their lookup rows for each salt value.

    The salt is derived from the input partition ID, so it spreads identical rows and is stable across task retries.
    """
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    salted = with_shard_count(
        df.withColumn("salt", F.spark_partition_id()), keys, hot_keys
    )
    salted = salted.withColumn("salt", F.col("salt") % F.col("n_shards")).drop(
        "n_shards"
    )
    replicated = with_shard_count(lookup, keys, hot_keys).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    return salted.join(replicated.drop("n_shards"), [*keys, "salt"], how).drop("salt")


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"24L + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"32L + 8L * coalesce(array_size({field.name}), 0)"
    return "16L"
