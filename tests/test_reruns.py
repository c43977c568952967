"""Tests for job reruns, late-arriving data and long-running streams. All test data is synthetic."""

import json
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from bidwright.plans.accounting import (
    incremental_accounting_merge,
    replay_revenue_backfill,
)
from bidwright.plans.feeds import winning_bids_publish
from bidwright.plans.flooding import flooding_senders_job
from bidwright.session import settings, create_small_df
from bidwright.sources.inputs import Inputs
from bidwright.sources.topics import StoredTopic
from bidwright.storage.tables import AppendTable
from bidwright.streaming import interests, runner
from bidwright.streaming.counters import tick_summary_job
from bidwright.streaming.dashboard import dashboard_serving_job
from bidwright.streaming.export import archive_topic_job
from bidwright.streaming.ledger import LedgerTables, land_winning_bids_job
from bidwright.streaming.runner import FINAL, RunMode, StreamJob
from tests.compare import assert_same_rows, query
from tests.tables import (
    add_rows,
    at,
    make_bid_payload,
    make_event_payload,
    line,
    message,
    tick,
    vec,
    write_tables,
)
from tests.test_streaming import delete_last_commit, read_stored_table

MODELS = {
    "word_model": [(1, line("beer", vec(1))), (2, line("milk", vec(0, 1)))],
    "product_model": [
        (1, "products.txt", line("ale", vec(1))),
        (2, "products.txt", line("cream", vec(0, 1))),
    ],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "in", **MODELS)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_late_rows(spark, out):
    return (
        read_stored_table(spark, f"{out}/quarantine")
        .filter("verdict = 'late'")
        .select("feed", "msg_id", "payload")
        .collect()
    )


def test_late_row_is_quarantined_and_counted_once(spark, folder, out, tmp_path):
    for second in (10, 20, 15, 19, 30):
        add_rows(
            folder,
            "price_ticks",
            [(second, at(second), f"s{100 - second};;1;{second}")],
        )
        tick_summary_job(spark, folder, out)
        delete_last_commit(out)
    add_rows(folder, "price_ticks", [(31, at(31), "a;;1;31")])
    tick_summary_job(spark, folder, out, FINAL)
    rows_by_file = [
        read_stored_table(spark, path).collect()
        for path in sorted(tmp_path.glob("out/summaries/*/*.parquet"))
    ]
    assert [row.total_volume for rows in rows_by_file for row in rows] == [
        10,
        19,
        20,
        31,
        30,
    ]
    assert read_late_rows(spark, out) == [("price_ticks", 15, "s85;;1;15")]
    assert spark.read.json(f"{out}/quarantine_counts").select(
        "verdict", "count"
    ).collect() == [("late", 1)]


def test_finalized_output_rejects_new_input_on_every_run(spark, folder, out):
    add_rows(folder, "price_ticks", [(1, at(10), "a;;1;1"), (2, at(10), "broken")])
    assert [tick_summary_job(spark, folder, out, FINAL).count() for _ in range(2)] == [
        1,
        1,
    ]
    add_rows(folder, "price_ticks", [(3, at(20), "a;;1;1")])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="a final run has closed"):
            tick_summary_job(spark, folder, out)


def test_archive_appends_only_new_records(spark, folder, out):
    for run in (1, 2):
        add_rows(
            folder,
            "vector_ticks",
            [tick(3 * run + n, 10 - run, n, "u", vec(1)) for n in range(3)],
        )
        assert archive_topic_job(spark, folder, out).collect() == [
            ("2024/02/29/23", 3 * run, 3 * run, 1)
        ]


def test_late_arriving_wins_are_billed(spark, folder, out):
    expected = [
        (2, 101.0, 2),
        (3, 111.0, 2),
        (3, 111.0, 2),
        (4, 1111.0, 3),
        (5, 1113.0, 3),
    ]
    for wins, totals in zip(
        ([(1, 0), (100, 4000)], [(10, 4000)], [], [(1000, 100_000)], [(2, 5)]), expected
    ):
        add_rows(
            folder,
            "winning_bids",
            [
                ("ale", "u", float(price), at(0), at(landed_at))
                for price, landed_at in wins
            ],
        )
        assert incremental_accounting_merge(spark, folder, out).select(
            "cnt", "cost", "n_runs"
        ).collect() == [totals]


def test_backfill_clears_hour_that_no_longer_has_revenue(spark, folder, out, tmp_path):
    def make_input_tables(second):
        return {
            "bid_prices": [("ale", 5.0)],
            "tweet_feed": [(1, at(second), message(second, "u", ["beer"]))],
        }

    replay_revenue_backfill(
        spark,
        write_tables(tmp_path / "older", **MODELS, **make_input_tables(-7200)),
        out,
    )
    assert (
        replay_revenue_backfill(
            spark, write_tables(folder, **make_input_tables(5)), out
        ).count()
        == 2
    )
    add_rows(folder, "bid_feed", [(1, at(9000), make_bid_payload(0, "ale", 0))])
    assert replay_revenue_backfill(spark, folder, out).collect() == [
        ("ale", None, at(-7200), 1, 5.0)
    ]


def test_ledger_publish_appends_new_wins_to_topic(spark, folder, out):
    for n_wins in (2, 4):
        add_rows(folder, "winning_bids", [("ale", "u", 1.0, at(0), at(1))] * 2)
        assert winning_bids_publish(spark, folder, out).count() == n_wins
    assert StoredTopic(spark, f"{out}/winning_bids").read().dropna().count() == 4


def test_only_sessions_near_new_ticks_are_rebuilt(spark, folder, out, monkeypatch):
    add_rows(
        folder,
        "vector_ticks",
        [tick(n, 0, 100 * n, uid, vec(1)) for n in range(20) for uid in "uv"],
    )
    interests.user_sessions_stream(spark, folder, out)
    input_counts = []
    join_sessions = interests.join_sessions

    def spy_join_sessions(pieces, gap_seconds):
        input_counts.append(pieces.count())
        return join_sessions(pieces, gap_seconds)

    monkeypatch.setattr(interests, "join_sessions", spy_join_sessions)
    add_rows(folder, "vector_ticks", [tick(99, 1, 550, "u", vec(1))])
    assert interests.user_sessions_stream(
        spark, folder, out
    ).count() == 39 and input_counts == [3]


def test_large_session_table_writes_only_changed_rows(
    spark, folder, out, tmp_path, as_if_huge
):
    add_rows(
        folder, "vector_ticks", [tick(n, 0, 100 * n, "u", vec(1)) for n in range(20)]
    )
    interests.user_sessions_stream(spark, folder, out)
    add_rows(folder, "vector_ticks", [tick(99, 1, 550, "u", vec(1))])
    sessions = interests.user_sessions_stream(spark, folder, out)
    expected = [(at(100 * n), 3 if n == 5 else 1) for n in range(20) if n != 6]
    assert_same_rows(sessions.select("first_ts", "n_ticks").collect(), expected)
    changes = read_stored_table(spark, max(tmp_path.glob("out/sessions/v*-changes")))
    assert_same_rows(
        changes.select("first_ts", "last_ts").collect(),
        [(at(500), at(600)), (at(600), None)],
    )


def test_rerun_overwrites_flagged_senders(spark, folder, out, tmp_path):
    send_times = {
        "steady": (0, 1800, 3600, 3600, 5400),
        "burst": (3599, 3601, 7198.999999),
    }
    add_rows(
        folder,
        "tweet_feed",
        [
            (0, at(0), message(n, uid, []))
            for uid in send_times
            for n in send_times[uid]
        ],
    )
    for n_wins in (1, 2):
        add_rows(
            folder,
            "winning_bids",
            [("ale", uid, 1.5, at(0), at(0)) for uid in send_times],
        )
        flagged = flooding_senders_job(spark, folder, out, limit=2)
        assert flagged.collect() == [("burst", "ale", 3, n_wins, 1.5 * n_wins)]
    assert read_stored_table(
        spark, max(tmp_path.glob("out/flagged_senders/v*"))
    ).collect() == [("burst", 3)]
    assert read_stored_table(
        spark, max(tmp_path.glob("out/flood_costs/v*"))
    ).collect() == [("ale", 2, 3.0)]


def test_landing_reads_only_recent_ledger_parts(spark, folder, out, monkeypatch):
    tables = LedgerTables(StreamJob(spark, out, FINAL), Inputs(spark, folder).wins())
    part_counts = []

    def spy_read_after(number):
        part_counts.append(
            len([part for part in tables.ledger.numbers() if part > number])
        )
        return AppendTable.read_after(tables.ledger, number)

    monkeypatch.setattr(tables.ledger, "read_after", spy_read_after)
    for second in (10, 20, 30, 30):
        winner = (
            "ale",
            "u",
            1.0,
            at(second),
            at(second) + timedelta(seconds=1),
            second,
        )
        tables.land(create_small_df(spark, [winner], tables.ledger.schema.toDDL()))
    assert max(part_counts) == 1 and tables.balances.read().collect() == [
        ("ale", 0, 3, 3.0)
    ]


def test_retention_purges_intermediate_topic_while_running(
    spark, folder, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "RETENTION_SECONDS", 0)
    monkeypatch.setattr(runner, "_CHECK_SECONDS", 0.2)
    add_rows(folder, "bid_prices", [("ale", 1.0)])
    job_thread = threading.Thread(
        target=land_winning_bids_job,
        args=(spark, folder, out, RunMode(every="0.2 seconds")),
    )

    def wait_for_path_count(pattern, count):
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob(pattern))) != count:
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    job_thread.start()
    try:
        for n in range(1, 4):
            add_rows(
                folder,
                "event_feed",
                [(n, at(10 * n), make_event_payload(0, "u", {"ale": 1}))],
            )
            wait_for_path_count("out/landing/checkpoint/commits/[0-9]*", n)
        wait_for_path_count("out/auction/winning_bids/part*", 0)
    finally:
        for active_query in spark.streams.active:
            active_query.stop()
        job_thread.join()
    assert land_winning_bids_job(spark, folder, out).select("n_new").collect() == [(3,)]
