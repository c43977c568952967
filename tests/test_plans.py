"""Check physical query plans for scalability regressions."""

import re

import pytest

from bidwright.jobs import discover_jobs
from bidwright.sources.decode import decode_ticks
from bidwright.sources.inputs import Inputs

JOBS = discover_jobs()
REPORTS = [
    "auction_outcomes",
    "catalogue_change_impact",
    "competing_products",
    "cross_batch_missed_events",
    "feed_health_report",
    "interest_drift",
    "latest_bids",
    "product_index_column_average",
    "running_balance",
    "threshold_sweep",
    "trending_tags",
    "user_top_products",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_single_partition_or_row_udf(spark, awkward, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython")
        if node in plan
    ]


def test_payloads_are_parsed_once(spark, awkward, plan_of):
    plan = plan_of(
        Inputs(spark, awkward).messages().filter("uid > 'a' AND size(words) > 1")
    )
    assert plan.count("from_json(") == plan.count("parseJson(") == 1


def test_only_rejected_ticks_are_serialised_to_json(spark, awkward, plan_of):
    plan = plan_of(decode_ticks(Inputs(spark, awkward).table("vector_ticks")))
    assert re.search(
        r"CASE WHEN NOT \(verdict#\d+ = ok\) THEN [^\n]*StructsToJson", plan
    )


def test_scans_prune_unused_columns(spark, awkward, plan_of):
    assert "struct<pid:string,price:double,ts:timestamp>" in plan_of(
        JOBS["running_balance"](spark, awkward)
    )
    assert "struct<tick:string,uid:string,topic:array<double>>" in plan_of(
        JOBS["interest_drift"](spark, awkward)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert "row_number(), 1, Partial" in plan_of(JOBS["latest_winner"](spark, awkward))


def test_no_broadcast_hint_above_size_threshold(spark, awkward, as_if_huge, capsys):
    JOBS["state_top_products"](spark, awkward).explain("extended")
    assert "strategy=broadcast" not in capsys.readouterr().out
