"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bidwright.llm.arrays import SLICE_BYTES, iter_text_slices
from bidwright.session import settings
from bidwright.storage.scratch import materialize, scratch_scope

# Executors hold several off-heap copies of each batch. Spark's default limit of 64 MB is meant for short rows.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(12 << 20)

_STEP_SETTINGS = {
    _BATCH_SETTING: _BATCH_BYTES,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small row groups limit heap usage when reading and writing long texts and packed arrays.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared scratch storage and clean up its upstream shuffle files."""
    with settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables stored within the block on exit, except those stored with the yielded function."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, store)


def repartition_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key with a fixed partition count, so AQE does not coalesce compute-heavy work into too few tasks."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def group_round_robin(rows: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id column, assigning groups to partitions round-robin for less skew than hashing."""
    keyed_df = rows.withColumn(group_col, F.col(group_col).cast("int"))
    return keyed_df.repartitionById(
        min(_get_shuffle_partitions(rows), n_groups), group_col
    ).groupBy(group_col)


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{purpose}_{uuid4().int % 10**18}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns of the same name."""
    struct_col = spare_name("fields")
    rows = rows.withColumn(struct_col, struct)
    return rows.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_fields(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `key` to the first column of `lookup_df` and add its other columns, replacing any of the same name.

    AQE splits the join partitions of skewed keys.
    """
    struct_col = spare_name("fields")
    join_key = spare_name("key")
    lookup_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(join_key),
        F.struct(*lookup_df.columns[1:]).alias(struct_col),
    )
    return with_struct_fields(
        rows.withColumn(join_key, key).join(lookup_df, join_key, how), F.col(struct_col)
    ).drop(join_key, struct_col)


def apply_text_udf(
    schema: str,
    func: Callable[..., Sequence],
    *columns: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to size-limited slices of `columns` (text first) and return its output arrays as a struct column.

    Sets the session's Arrow batch size limit if it is unset, since the caller evaluates the result later.
    """
    if (conf := SparkSession.active().conf).get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        def iter_slice_results() -> Iterator[pa.StructArray]:
            for row_slice in iter_text_slices(arrays[0], max_bytes):
                results = zip(
                    func(*(array[row_slice] for array in arrays)), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(values, f.type) for values, f in results],
                    fields=fields,
                )

        return pa.concat_arrays(
            [pa.array([], pa.struct(fields)), *iter_slice_results()]
        )

    # Marked non-deterministic only so that a filter on the result does not make Spark compute it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type, safe=False)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
