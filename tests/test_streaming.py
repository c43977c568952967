"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import json
import threading
import time
from inspect import signature
from pathlib import Path

import pytest

from bidwright import statements
from bidwright.jobs import discover_jobs
from bidwright.sources.schemas import TABLE_SCHEMAS
from bidwright.sources.topics import StoredTopic
from bidwright.streaming.counters import tick_summary_job
from bidwright.streaming.ledger import land_winning_bids_job, revenue_hourly_stream
from bidwright.streaming.runner import CATCH_UP, FINAL, RunMode
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_statement, query
from tests.tables import add_rows, at, line, vec, write_tables

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "mode" in signature(job).parameters
}
JOBS_WITH_SQL = [name for name in statements.names() if name in JOBS]


def write_inputs_incrementally(folder, n_parts, split_ledger=False, align_bids=False):
    """Write the edge-case tables in parts, yielding the run mode to use after each part.

    Topics are split by row count, so a boundary can fall mid-batch. With `align_bids`, bids are split at the
    same arrival times as events, for jobs that do not wait for bids.
    """
    tables = generate_edge_case_tables()
    topics = [name for name in tables if "arrived" in TABLE_SCHEMAS[name]]
    streams = {
        name: sorted(tables.pop(name), key=lambda row: (row[1], row[0]))
        for name in topics
    }
    if split_ledger:
        streams["winning_bids"] = sorted(
            tables.pop("winning_bids"), key=lambda row: row[-1]
        )
    offsets = {
        name: [len(rows) * part // n_parts for part in range(n_parts + 1)]
        for name, rows in streams.items()
    }
    if align_bids:
        cutoffs = [
            streams["event_feed"][offset][1] for offset in offsets["event_feed"][1:-1]
        ]
        offsets["bid_feed"][1:-1] = [
            sum(row[1] < cutoff for row in streams["bid_feed"]) for cutoff in cutoffs
        ]
    write_tables(folder, **tables)
    for part in range(n_parts):
        for name, rows in streams.items():
            add_rows(folder, name, rows[offsets[name][part] : offsets[name][part + 1]])
        yield FINAL if part == n_parts - 1 else CATCH_UP


def delete_last_commit(out):
    """Delete each checkpoint's last commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in Path(out).glob("**/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def read_stored_table(spark, path):
    return spark.read.parquet(str(path), recursiveFileLookup=True)


def test_republished_winning_bids_are_deduplicated(spark, awkward, tmp_path):
    land_winning_bids_job(spark, awkward, str(tmp_path))
    topic = StoredTopic(spark, str(tmp_path / "auction/winning_bids"))
    topic.append(topic.read(), 1000)
    assert_matches_statement(
        land_winning_bids_job(spark, awkward, str(tmp_path)),
        "land_winning_bids_job",
        awkward,
    )


def test_out_of_order_rows_are_processed_or_quarantined(spark, awkward, tmp_path):
    folder = write_tables(tmp_path / "in")
    unordered_ticks = generate_edge_case_tables()["price_ticks"]
    for part in range(3):
        add_rows(folder, "price_ticks", unordered_ticks[part::3])
    late_tolerant_mode = RunMode(batch_limit=1, disorder="1 day")
    assert_matches_statement(
        tick_summary_job(spark, folder, mode=late_tolerant_mode),
        "tick_summary_job",
        awkward,
    )

    summaries = tick_summary_job(
        spark, folder, str(tmp_path / "out"), RunMode(final=True, batch_limit=1)
    )
    quarantine = read_stored_table(spark, tmp_path / "out/quarantine")
    assert not quarantine.filter("verdict = 'late'").isEmpty()
    assert sum(row.n_quotes for row in summaries.collect()) + quarantine.count() == len(
        unordered_ticks
    )
