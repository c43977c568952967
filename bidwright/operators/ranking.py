"""Ranking and row numbering without shuffling an entire group or table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.storage.scratch import materialize

# Scores are rounded to this many decimals before comparison, so that Spark's non-deterministic
# floating-point summation order does not affect tie-breaking.
SCORE_DECIMALS = 9

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def score_desc(column: str = "score") -> Column:
    """Return a descending sort expression on the rounded score."""
    return F.round(column, SCORE_DECIMALS).desc()


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark limits each group to `k` rows per partition before the shuffle, but only for `k` up to the
    `GROUP_LIMIT_SETTING` threshold. For larger `k`, the same limit is applied explicitly.
    """
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("task", F.spark_partition_id())
        df = _filter_top_k(with_partition_id, [*keys, "task"], order_by, k).drop(
            "task", "place"
        )
    return _filter_top_k(df, keys, order_by, k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], column: str
) -> DataFrame:
    """Add a global 1-based row number following `order_by`. Tied rows get consecutive numbers.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    Ties are broken by input partition ID, so large numbers of identical rows still spread across partitions.
    """
    sorted_df = (
        df.withColumn("task", F.spark_partition_id())
        .orderBy(*order_by, "task")
        .drop("task")
    )
    indexed_df = materialize(
        sorted_df.withColumn(column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(column, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        column, partition_offset + F.col(column) % (1 << _ROW_BITS)
    )


def _filter_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
