"""Running totals over groups of any size, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidwright.llm.frames import join_fields, spare_name, store


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column],
    group_by: Column | None = None,
) -> DataFrame:
    """Add a column for each entry in `values`, holding its exclusive prefix sum within each `group_by` group.

    Ties in `order_by` are broken arbitrarily. Null keys form their own group.

    Only the keys and values are sorted, into evenly sized range partitions that may split groups and ties. Each
    partition is summed independently, and only one subtotal per partition and group is combined in a single task.
    """
    row_id = spare_name("row")
    df = store(df.withColumn(row_id, F.monotonically_increasing_id()))
    value_cols = [f"amount{i}" for i in range(len(values))]
    projected = df.select(
        F.struct((F.lit(0) if group_by is None else group_by).alias("key")).alias(
            "group"
        ),
        F.struct(*(key.alias(f"key{i}") for i, key in enumerate(order_by))).alias(
            "place"
        ),
        F.col(row_id).alias("row"),
        *(value.alias(name) for name, value in zip(value_cols, values.values())),
    )
    partitioned = store(
        projected.repartitionByRange("group", "place", "row").withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(name)

    subtotals = partitioned.groupBy("group", "range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("group").orderBy("range")
    offsets = subtotals.select(
        "group",
        "range",
        *(
            sum_preceding(name, group_window).alias(f"carried_{name}")
            for name in value_cols
        ),
    )
    partition_window = Window.partitionBy("group", "range").orderBy("place", "row")
    sums = [
        (
            F.col(f"carried_{value_col}") + sum_preceding(value_col, partition_window)
        ).alias(name)
        for value_col, name in zip(value_cols, values)
    ]
    sums_by_row = partitioned.join(offsets, ["group", "range"]).select("row", *sums)
    return join_fields(df, F.col(row_id), sums_by_row, "inner").drop(row_id)
