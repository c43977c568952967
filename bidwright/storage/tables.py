"""Tables stored as plain Parquet directories.

Each write goes to a hidden staging directory and is committed by renaming it. Readers never see partial
writes, and replaying a committed micro-batch is a no-op. Like Spark's own streaming checkpoints,
this requires a file system with atomic rename and a single writer per table.
"""

import time
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidwright.functions.json import JSON_OPTIONS
from bidwright.session import settings
from bidwright.storage import files


class _AtomicFolder:
    """A directory of immutable, atomically committed subdirectories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._partition_by = partition_by
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self._own = files.ManagedFolders(spark)
        self._known: set[str] | None = None
        files.make_folder(spark, path)

    def _write(self, rows: DataFrame, name: str) -> None:
        staging_path = files.make_staging_path(self.path)
        rows.select(*self.schema.names).write.save(
            staging_path, self._format, partitionBy=self._partition_by, **self._options
        )
        self._commit(staging_path, name)

    def _commit(self, staging_path: str, name: str) -> None:
        self._own.commit(staging_path, f"{self.path}/{name}")
        self._known = self._known or set(self._names())
        self._known.add(name)

    def _discard(self, name: str) -> None:
        if self._own.discard(f"{self.path}/{name}") and self._known:
            self._known.discard(name)

    def _names(self) -> list[str]:
        """List the subdirectory names. They are cached after the first write, as this instance is the only writer."""
        return (
            sorted(self._known)
            if self._known
            else files.list_names(self.spark, self.path, "[a-z]*")
        )

    def _load(self, names: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        reader = self.spark.read.options(
            recursiveFileLookup=not self._partition_by, **self._options
        )
        return reader.load(paths, self._format, self.schema)


class AppendTable(_AtomicFolder):
    """An append-only table made up of numbered parts."""

    def append(self, rows: DataFrame, part_number: int) -> DataFrame:
        """Write `rows` as the given part, unless it already exists, and return the stored part."""
        if not self.has(part_number):
            self._write(rows, _part_name(part_number))
        return self._load([_part_name(part_number)])

    def has(self, part_number: int) -> bool:
        """Return whether the given part exists."""
        return files.exists(self.spark, f"{self.path}/{_part_name(part_number)}")

    def numbers(self) -> list[int]:
        """Return the stored part numbers in ascending order."""
        return sorted(int(name.removeprefix("part")) for name in self._names())

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._load([""])

    def read_after(self, part_number: int) -> DataFrame:
        """Read the parts numbered above `part_number` without scanning the others."""
        return self._load(
            [_part_name(part) for part in self.numbers() if part > part_number]
        )


class ExpiringTable(AppendTable):
    """A table whose rows expire `ttl_seconds` after their `ts`, using the latest second added as the current time.

    A part's number is an upper bound on its timestamps, so expired parts are never scanned, whichever run wrote them.
    Each run deletes its own expired parts. Those from earlier runs are listed by `expired_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, ttl_seconds: int
    ) -> None:
        super().__init__(spark, path, schema)
        self._ttl = ttl_seconds

    def add(self, rows: DataFrame, max_ts: int) -> None:
        """Append rows newer than all stored rows, up to the Unix second `max_ts`, as one part per TTL interval."""
        staging_path = self._own.temporary(self.path, "_draft")
        part_number = (
            max_ts - F.floor((max_ts - F.unix_seconds("ts")) / self._ttl) * self._ttl
        )
        # Keep one writer open per part so that tasks do not have to sort their rows.
        with settings(
            rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
        ):
            rows.select(*self.schema.names, part_number.alias("number")).write.parquet(
                f"{staging_path}/all", partitionBy="number"
            )
        for partition_dir in files.list_names(
            self.spark, f"{staging_path}/all", "number=*"
        ):
            if not self.has(part := int(partition_dir.removeprefix("number="))):
                self._commit(f"{staging_path}/all/{partition_dir}", _part_name(part))
        self._own.discard(staging_path)
        for name in self._expired():
            self._discard(name)

    def read(self) -> DataFrame:
        """Read the rows that have not expired."""
        cutoff = self._horizon()
        return self.read_after(cutoff).filter(
            F.col("ts") > F.timestamp_seconds(F.lit(cutoff))
        )

    def expired_folders(self) -> list[str]:
        """List the directories that contain only expired rows, for a retention policy to delete."""
        return [f"{self.path}/{name}" for name in self._expired()]

    def _horizon(self) -> int:
        return max(self.numbers(), default=0) - self._ttl

    def _expired(self) -> list[str]:
        cutoff = self._horizon()
        return [_part_name(part) for part in self.numbers() if part <= cutoff]


class SnapshotTable(_AtomicFolder):
    """A table written as full snapshots. The current snapshot is the latest `v<version>-full` directory.

    Pass an explicit `version` to make writes idempotent: versions no newer than the latest are ignored.
    """

    # Retain superseded versions for this long so that in-flight reads can finish.
    GRACE_SECONDS = 600

    def version(self) -> int:
        """Return the latest version, or -1 if the table has never been written."""
        names = self._names()
        return int(names[-1][1:].partition("-")[0]) if names else -1

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame does not reflect later writes."""
        return self._load(self._current())

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write_version(rows, version, "full")
        now = time.monotonic()
        for name in set(self._names()) - set(self._current()):
            if now - self._outdated_since.setdefault(name, now) >= self.GRACE_SECONDS:
                self._discard(name)
                del self._outdated_since[name]

    @cached_property
    def _outdated_since(self) -> dict[str, float]:
        return {}

    def _write_version(self, rows: DataFrame, version: int | None, kind: str) -> None:
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._write(rows, f"v{version:012d}-{kind}")

    def _current(self) -> list[str]:
        names = self._names()
        snapshot_indices = [i for i, name in enumerate(names) if name.endswith("full")]
        return names[snapshot_indices[-1] :] if snapshot_indices else []


class KeyedTable(SnapshotTable):
    """A table with upserts: new rows replace all stored rows with the same key, using null-safe equality.

    Small tables are rewritten in full. Large tables use merge-on-read: changed rows are written to
    `v<version>-changes` and compacted once `MAX_CHANGE_SETS` change sets have accumulated.
    """

    REWRITE_BYTES = 64 << 20
    MAX_CHANGE_SETS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame does not reflect later writes."""
        names = self._current()
        if len(names) < 2:
            return self._load(names)
        change_sets = [
            self._load([name]).withColumn("change_set", F.lit(name))
            for name in names[1:]
        ]
        changes_df = reduce(DataFrame.union, change_sets)
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("change_set"))
        )
        latest_df = (
            changes_df.withColumn("change_age", recency_rank)
            .filter("change_age = 1")
            .select(*self.schema.names)
        )
        return self._by_key(self._load(names[:1]), changes_df, "anti").union(latest_df)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing any stored rows with matching keys. `rows` may be evaluated twice."""
        if self._is_due_for_rewrite():
            unmatched_df = self._by_key(self.read(), rows, "anti")
            self.replace(
                unmatched_df.union(rows.select(*self.schema.names)).hint("rebalance"),
                version,
            )
        else:
            self._write_version(rows, version, "changes")

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int
    ) -> None:
        """Merge `rows` into the table. `combine` reduces each key's stored and new rows to its resulting rows."""
        if self._is_due_for_rewrite():
            self.replace(
                combine(rows.unionByName(self.read(), allowMissingColumns=True)),
                version,
            )
        else:
            matched_df = self._by_key(self.read(), rows, "semi")
            self._write_version(
                combine(rows.unionByName(matched_df, allowMissingColumns=True)),
                version,
                "changes",
            )

    def _is_due_for_rewrite(self) -> bool:
        names = self._current()
        if not names or len(names) > self.MAX_CHANGE_SETS:
            return True
        return (
            sum(files.size(self.spark, f"{self.path}/{name}") for name in names)
            < self.REWRITE_BYTES
        )

    def _by_key(self, stored_df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        keys_df = rows.select(
            *(F.col(name).alias(f"new_{name}") for name in self.key)
        ).distinct()
        return stored_df.join(
            keys_df,
            [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in self.key],
            how,
        )


class TimeSortedTable(KeyedTable):
    """A keyed table with files sorted by the timestamp column `by`, so filters for recent rows skip old Parquet pages.

    A new row with a null timestamp is a tombstone: it only deletes the stored rows with its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        by: str,
    ) -> None:
        super().__init__(spark, path, schema, key)
        self._by = by

    def read(self) -> DataFrame:
        """Read the current version, excluding tombstones. The returned DataFrame does not reflect later writes."""
        return super().read().dropna(subset=[self._by])

    def _write_version(self, rows: DataFrame, version: int | None, kind: str) -> None:
        rows = rows.dropna(subset=[self._by]) if kind == "full" else rows
        # Parquet keeps no statistics for Spark's default timestamp encoding (INT96).
        with settings(
            rows.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            super()._write_version(rows.sortWithinPartitions(self._by), version, kind)


def _part_name(part_number: int) -> str:
    return f"part{part_number:019d}"


def store(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = SnapshotTable(
        rows.sparkSession, path, rows.schema, file_format, partition_by
    )
    table.replace(rows)
    return table.read()
