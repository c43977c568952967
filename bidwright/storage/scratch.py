"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bidwright.storage import files

_scope: ContextVar[files.ManagedFolders | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`. It lasts as long as its `scratch_scope`, or else the application."""
    return (_scope.get() or files.ManagedFolders(spark)).temporary(
        _get_checkpoint_dir(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession, keep: bool = False) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in streaming jobs.

    With `keep`, they are retained until the application exits, even inside another scope.
    """
    managed_folders = files.ManagedFolders(spark)
    token = _scope.set(managed_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        if not keep:
            managed_folders.discard_all()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a scratch directory for callers that only need the returned DataFrame."""
    return out_dir or create_scratch_folder(spark)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to scratch Parquet files and reading it back.

    Unlike `checkpoint()`, this gives the optimizer accurate size statistics and allows column pruning.
    With `partition_by`, filters on that column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
