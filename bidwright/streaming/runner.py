"""Shared streaming infrastructure: run modes, arrival-time windows, quarantine and checkpointing.

A job's *batches* are clock-aligned windows over the broker's `arrived` timestamp, not Spark's micro-batches.
They are event-time windows closed by a watermark, so results do not depend on micro-batch boundaries
or restarts. A row delivered after one of its windows has closed is quarantined as `late`.

A first run that is also final reads its entire input in one micro-batch. No window stays open in that case,
so a job that uses `writes_batches` aggregates in a single pass and bypasses the state store.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial
from itertools import chain
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidwright.functions.json import to_json_message
from bidwright.functions.times import batch_end, floor_time
from bidwright.session import cached, run_in_parallel, settings
from bidwright.sources.decode import OK
from bidwright.sources.inputs import Inputs
from bidwright.sources.topics import StoredTopic
from bidwright.storage import files
from bidwright.storage.scratch import resolve_output_folder, scratch_scope
from bidwright.storage.tables import AppendTable
from bidwright.streaming.checkpoint import Checkpoint

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "feed string, msg_id bigint, arrived timestamp, verdict string, payload string"
)

# Defaults that the session can override. RocksDB lets state outgrow executor memory, micro-batches are cached
# too briefly to benefit from compression, and a topic's small directories are listed faster without a Spark job.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}

# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()

LATE = "late"

_TIME_MARKER = "time_mark"
_END_OF_INPUT = "end_of_input"
_END_OF_TIME = "9999-01-01T00:00:00Z"
_FAR_FUTURE_MILLIS = 7000 * 365 * 86_400_000
_CLUSTER_PARTITIONS = 200

# Index of the end-of-input marker among a query's sources. It directly follows the first feed.
_END_SOURCE = 1

# How long a topic between long-running stages retains a message after all consumers have read it.
RETENTION_SECONDS = 120

_CHECK_SECONDS = 5


@dataclass(frozen=True)
class RunMode:
    """Execution settings for a streaming job.

    final: treat the input as complete and close all remaining windows. Later runs cannot add input.
        By default, a run is final only if it has no `out_dir` and therefore cannot be resumed.
    every: trigger interval for a long-running job. By default a run processes the available input and stops.
    batch_limit: maximum number of files or Kafka records per micro-batch.
    disorder: watermark delay, or how far out of arrival order rows may be. Results are delayed by this long.
    """

    final: bool | None = None
    every: str | None = None
    batch_limit: int | None = None
    disorder: str = "2 seconds"

    def __post_init__(self) -> None:
        if self.final and self.every:
            raise ValueError("a job that keeps running cannot be final")

    def writing_to(self, out_dir: str | None) -> "RunMode":
        """Return this mode with `final` resolved for the given `out_dir`."""
        return (
            self
            if self.final is not None
            else replace(self, final=not (out_dir or self.every))
        )


AUTO = RunMode()
FINAL = RunMode(final=True)
CATCH_UP = RunMode(final=False)


class OutputClosedError(RuntimeError):
    """There is new input for a folder that a final run has closed."""


class StreamJob:
    """A streaming query and the data it stores in its output directory.

    The query resumes from `checkpoint`. `quarantine` holds rejected rows, and `quarantine_counts` holds their
    counts per micro-batch, feed and verdict.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, mode: RunMode) -> None:
        self.spark = spark
        self.mode = mode.writing_to(out_dir)
        self.folder = resolve_output_folder(spark, out_dir)
        self._quarantine = AppendTable(
            spark, self.path("quarantine"), QUARANTINE_SCHEMA
        )
        self._writer: DataStreamWriter | None = None
        self.checkpoint = Checkpoint(spark, self.path("checkpoint"))
        self._feeds: dict[int, tuple[Inputs, str]] = {}
        self._n_sources = 0
        self._with_closing: Callable[[DataFrame], DataFrame] | None = None
        self._form_batches: Callable[[DataFrame], DataFrame] | None = None
        self.handed_over: list[StoredTopic] = []
        self.preparations: list[Callable[[], object]] = []

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.folder}/{name}"

    def takes_over(self, topic: StoredTopic) -> None:
        """Register the job as a consumer of an upstream topic, so messages read by all consumers can expire."""
        self.handed_over.append(topic)

    def meanwhile(self, preload: Callable[[], object]) -> None:
        """Register a callback to preload a `write` dependency, such as a model, while the first micro-batch is read."""
        self.preparations.append(preload)

    def watermarked(
        self,
        inputs: Inputs,
        feed: str,
        decode: Callable[[DataFrame], DataFrame],
        clock: DataFrame | None = None,
    ) -> DataFrame:
        """Return a feed's decoded rows with `with_rejection` applied and a watermark on `arrived`.

        Multiple feeds must be unioned in the order of these calls.

        A watermark only advances on new data. To let a final run close the remaining windows, a second
        source emits one far-future sentinel row once the input is complete. The `arrived` timestamps of
        the optional `clock` stream also advance the watermark, for feeds that may go idle.
        """
        self._feeds[self._n_sources] = inputs, feed
        self._n_sources += 2 if clock is None else 3
        files.make_folder(self.spark, self.path(_END_OF_INPUT))
        markers = self.spark.readStream.text(self.path(_END_OF_INPUT)).selectExpr(
            "timestamp(value) AS arrived"
        )
        if clock is not None:
            markers = markers.union(clock.select(floor_time("arrived", 1)))
        decoded = decode(inputs.stream(feed, self.mode.batch_limit))
        df = decoded.unionByName(
            markers.withColumn("verdict", F.lit(_TIME_MARKER)), allowMissingColumns=True
        )
        return with_rejection(df, feed).withWatermark("arrived", self.mode.disorder)

    def per_batch(
        self,
        df: DataFrame,
        seconds: int,
        keys: Sequence[Column | str],
        *aggregates: Column,
        slide: int | None = None,
    ) -> DataFrame:
        """Aggregate watermarked rows by `keys` in windows of `seconds`, each identified by its `batch_end`.

        `slide` sets the interval, in seconds, of overlapping sliding windows. Rejected rows pass through as
        separate groups, so a single query parses the input once and writes both the output and the quarantine.
        """
        slide = slide or seconds
        self.closes_by(
            lambda raw: raw.withColumn("closes", batch_end("arrived", slide))
        )
        window = F.window("arrived", f"{seconds} seconds", f"{slide} seconds")
        grouped = df.groupBy(window, "refusal", *keys).agg(*aggregates)
        if slide != seconds:
            grouped = grouped.filter(
                f"refusal IS NULL OR window.end <= refusal.arrived + INTERVAL {slide} SECONDS"
            )
        return grouped.selectExpr("* EXCEPT (window)", "window.end AS batch_end")

    def closes_by(self, add_close_time: Callable[[DataFrame], DataFrame]) -> None:
        """Set the function that adds `closes` to raw rows: the watermark at which each row's earliest group closes."""
        self._with_closing = add_close_time

    def writes(
        self,
        df: DataFrame,
        write: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        salvage: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "StreamJob":
        """Register `write` to receive each micro-batch that has valid rows, and its id. It must be idempotent.

        `salvage` converts late rows, in their quarantine format, into additional rows for `write`.
        """

        def write_valid(
            batch: DataFrame, batch_id: int, should_recover_late: bool
        ) -> None:
            valid = batch.filter("refusal IS NULL").drop("refusal")
            if should_recover_late:
                late = (
                    batch.select("refusal.*")
                    .filter(F.col("verdict") == LATE)
                    .drop("verdict")
                )
                valid = valid.unionByName(salvage(late), allowMissingColumns=True)
            with scratch_scope(self.spark):
                write(valid, batch_id)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self._form_batches:
                if batch_id and not batch.isEmpty():
                    raise self._closed()
                # Match the batch ids of a stateful run, where windows close one micro-batch after the input is read.
                batch = self._form_batches(batch)
                batch_id = batch_id + 1
            else:
                for late in self._late_rows(batch_id):
                    batch = batch.unionByName(late, allowMissingColumns=True)
            with cached(batch):
                counts = (
                    batch.selectExpr("refusal.feed", "refusal.verdict")
                    .groupBy("feed", "verdict")
                    .count()
                    .collect()
                )
                actions = []
                if rejection_counts := [
                    row for row in counts if row.verdict not in (None, _TIME_MARKER)
                ]:
                    actions.append(
                        partial(self._set_aside, batch, batch_id, rejection_counts)
                    )
                should_recover_late = salvage is not None and any(
                    row.verdict == LATE for row in counts
                )
                if should_recover_late or any(row.verdict is None for row in counts):
                    actions.append(
                        partial(write_valid, batch, batch_id, should_recover_late)
                    )
                # Streaming disables adaptive query execution, but these batch actions need it to handle skew.
                with settings(
                    batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    run_in_parallel(batch.sparkSession, *actions)

        if "refusal" not in df.columns:
            df = df.withColumn(
                "refusal", F.lit(None).cast(f"struct<{QUARANTINE_SCHEMA}>")
            )
        return self.writes_to(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def writes_batches(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        write: Callable[[DataFrame, int], object],
        salvage: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "StreamJob":
        """Like `writes`, but for the closed windows that `aggregate` produces from the watermarked `df`."""
        if not self.is_single_pass:
            return self.writes(aggregate(df), write, salvage=salvage)
        self._form_batches = aggregate
        return self.writes(df, write)

    @cached_property
    def is_single_pass(self) -> bool:
        """Whether the first micro-batch holds the entire input. Read from the checkpoint once that batch is planned."""
        if self.checkpoint.has_begun():
            return self.checkpoint.has_read_without_state(_END_SOURCE)
        return self.mode.final and not self.mode.batch_limit

    def writes_to(self, sink: DataStreamWriter) -> "StreamJob":
        """Configure the job to write to a built-in Spark sink."""
        self._writer = sink.queryName(self.folder).option(
            "checkpointLocation", self.checkpoint.path
        )
        return self

    def run(self) -> None:
        """Run the job according to its run mode."""
        run_in_order([self])

    def start(self) -> StreamingQuery:
        """Start the query without blocking."""
        trigger = (
            {"processingTime": self.mode.every}
            if self.mode.every
            else {"availableNow": True}
        )
        # The checkpoint permanently fixes the state partition count, and the cluster may not have scaled up yet.
        context = self.spark.sparkContext
        partitions = max(
            context.defaultParallelism,
            1 if context.master.startswith("local") else _CLUSTER_PARTITIONS,
        )
        defaults = {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(partitions)}
        with _START_LOCK:
            unset = {
                name: value
                for name, value in defaults.items()
                if self.spark.conf.get(name, None) is None
            }
            with settings(self.spark, unset):
                return self._writer.trigger(**trigger).start()

    def end_input(self) -> None:
        """Mark the input as complete, so the next micro-batch closes all open windows."""
        if self._feeds:
            files.write_text_atomically(
                self.spark, self.path(_END_OF_INPUT), "mark.txt", _END_OF_TIME
            )

    def _closed(self) -> OutputClosedError:
        return OutputClosedError(
            f"a final run has closed {self.folder}; the new input was not taken"
        )

    def _late_rows(self, batch_id: int) -> Iterator[DataFrame]:
        """Yield late rows by re-reading the micro-batch's input, because Spark drops them silently."""
        if not (
            self._feeds and (watermark_ms := self.checkpoint.closed_through(batch_id))
        ):
            return
        watermark = F.timestamp_millis(F.lit(watermark_ms))
        for source_index, (inputs, feed) in self._feeds.items():
            if (
                raw := self.checkpoint.rows_read(batch_id, source_index, inputs, feed)
            ) is not None:
                if watermark_ms > _FAR_FUTURE_MILLIS and not raw.isEmpty():
                    raise self._closed()
                fields = raw.drop("msg_id", "arrived").columns
                payload = (
                    F.col(fields[0])
                    if len(fields) == 1
                    else to_json_message(**{name: name for name in fields})
                )
                late = self._with_closing(
                    raw.filter(F.col("arrived") < watermark)
                ).filter(F.col("closes") <= watermark)
                yield with_rejection(
                    late.withColumns({"verdict": F.lit(LATE), "payload": payload}), feed
                )[["refusal"]]

    def _set_aside(
        self, batch: DataFrame, batch_id: int, counts: Sequence[Row]
    ) -> None:
        rejected = batch.select("refusal.*").filter(F.col("verdict") != _TIME_MARKER)
        self._quarantine.append(rejected, batch_id)
        lines = [json.dumps({"batch_id": batch_id, **row.asDict()}) for row in counts]
        files.write_text_atomically(
            self.spark,
            self.path("quarantine_counts"),
            f"batch{batch_id}.json",
            "\n".join(lines),
        )
        log.info("set aside: %s", " ".join(lines))


def with_rejection(decoded: DataFrame, feed: str) -> DataFrame:
    """Replace a decoder's `verdict` and `payload` columns with a `refusal` struct, which is null for valid rows."""
    expr = f"if(verdict = '{OK}', NULL, struct('{feed}' AS feed, msg_id, arrived, verdict, payload)) AS refusal"
    return decoded.selectExpr("* EXCEPT (verdict, payload)", expr)


def run_in_order(*stages: Sequence[StreamJob]) -> None:
    """Run stages of jobs that share a run mode, in dependency order. If one job fails, the others are stopped.

    Jobs within a stage run concurrently. Long-running jobs are all started at once.
    """
    mode = stages[0][0].mode
    for jobs in [list(chain(*stages))] if mode.every else stages:
        # With a batch limit, drain the backlog first so the end-of-input marker is not read before pending rows.
        if not mode.final or mode.batch_limit:
            _await_all(jobs)
        if mode.final:
            for job in jobs:
                job.end_input()
            _await_all(jobs)


def _await_all(jobs: Sequence[StreamJob]) -> None:
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start())
        for preload in chain(*(job.preparations for job in jobs)):
            preload()
        running = queries
        while running := [
            query
            for query in running
            if not query.awaitTermination(_CHECK_SECONDS / len(running))
        ]:
            if jobs[0].mode.every and not jobs[0].mode.batch_limit:
                _retire_consumed_messages(jobs, queries)
    finally:
        for query in queries:
            query.stop()


def _retire_consumed_messages(
    jobs: Sequence[StreamJob], queries: Sequence[StreamingQuery]
) -> None:
    """Expire consumed messages to bound file listing time, since consumers list the whole topic every micro-batch."""
    for topic in {topic for job in jobs for topic in job.handed_over}:
        consumers = [
            query for job, query in zip(jobs, queries) if topic in job.handed_over
        ]
        topic.retire(min(map(_get_last_poll_time, consumers)) - RETENTION_SECONDS)


def _get_last_poll_time(query: StreamingQuery) -> float:
    """Return when the last completed micro-batch polled for input.

    The first micro-batch of a run is ignored because it may be a replay, which does not poll.
    """
    progress = query.recentProgress
    return (
        datetime.fromisoformat(progress[-1].timestamp).timestamp()
        if len(progress) > 1
        else 0.0
    )
