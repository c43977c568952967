"""Read the watermark and source offsets that a query checkpoints before running each micro-batch."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from bidwright.sources.inputs import Inputs
from bidwright.storage import files

_NO_OFFSET = "-"


class Checkpoint:
    """A read-only view of the Spark-managed checkpoint directory at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def closed_through(self, batch_id: int) -> int:
        """Return the watermark, in milliseconds, up to which earlier micro-batches have finalized all groups."""
        return (
            json.loads(self._plan(batch_id - 1)[0])["batchWatermarkMs"]
            if batch_id
            else 0
        )

    def has_begun(self) -> bool:
        """Return whether the offset log contains any micro-batch."""
        return bool(self._planned())

    def has_read_without_state(self, source_index: int) -> bool:
        """Return whether the query is stateless and has read from the given source. Requires `has_begun()`."""
        if files.exists(self._spark, f"{self.path}/state"):
            return False
        return self._plan(max(self._planned()))[1 + source_index] != _NO_OFFSET

    def rows_read(
        self, batch_id: int, source_index: int, inputs: Inputs, feed: str
    ) -> DataFrame | None:
        """Re-read the raw rows that a micro-batch consumed from the given source, or return None if there were none."""
        start = self._plan(batch_id - 1)[1 + source_index] if batch_id else _NO_OFFSET
        if (end := self._plan(batch_id)[1 + source_index]) == start:
            return None
        if "logOffset" not in json.loads(end):
            return inputs.between_offsets(
                feed, "earliest" if start == _NO_OFFSET else start, end
            )
        first_log_offset = (
            0 if start == _NO_OFFSET else json.loads(start)["logOffset"] + 1
        )
        log_offsets = range(first_log_offset, json.loads(end)["logOffset"] + 1)
        return inputs.in_files(
            feed,
            [
                path
                for offset in log_offsets
                for path in self._listed(source_index, offset)
            ],
        )

    def _planned(self) -> list[int]:
        return [
            int(name)
            for name in files.list_names(self._spark, f"{self.path}/offsets", "[0-9]*")
        ]

    def _plan(self, batch_id: int) -> list[str]:
        """Read a micro-batch's offset log entry: its metadata, followed by the end offset of each source."""
        return files.read_text(
            self._spark, f"{self.path}/offsets/{batch_id}"
        ).splitlines()[1:]

    def _listed(self, source_index: int, log_offset: int) -> list[str]:
        log = f"{self.path}/sources/{source_index}/{log_offset}"
        lines = files.read_text(
            self._spark, log if files.exists(self._spark, log) else f"{log}.compact"
        ).splitlines()
        return [
            unquote(entry["path"])
            for entry in map(json.loads, lines[1:])
            if entry["batchId"] == log_offset
        ]
