"""Tests that detection, auctions and training avoid unnecessary data movement. All IDs and prices are synthetic."""

import pickle

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bidwright.operators import joins
from bidwright.operators.auction import shortlist_candidates, select_winners
from bidwright.operators.catalogue import Catalogue
from bidwright.operators.graph import DirectedEdges
from bidwright.session import create_small_df
from bidwright.sources.topics import StoredTopic
from tests.compare import assert_same_rows
from tests.tables import at, vec

PRICE_CHANGE_SCHEMA = "pid string, ts timestamp, bid_price double"


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out


def build_auction_contenders(spark):
    event_rows = [
        (1, at(10), [("a", 0.5), ("b", 0.5 + 1e-11), ("c", 0.4), ("unpriced", 1.0)]),
        (2, at(20), [("a", 0.5), ("b", 0.5), ("c", 0.4)]),
        (3, at(20), []),
        (4, at(30), [("c", 0.9), ("unknown", 1.0)]),
    ]
    events_df = create_small_df(
        spark,
        event_rows,
        "msg_id long, ts timestamp, candidates array<struct<pid:string,score:double>>",
    )
    price_changes = [
        ("b", at(-20), 9.0),
        ("b", at(0), 2.0),
        ("c", at(20), 5.0),
        ("c", at(30), 0.0),
    ]
    opening_prices = [("a", 2.0), ("b", 7.0), ("c", 2.0), ("unpriced", None)]
    opening_prices_df = create_small_df(
        spark, opening_prices, "pid string, bid_price double"
    )
    return shortlist_candidates(
        events_df,
        create_small_df(spark, price_changes, PRICE_CHANGE_SCHEMA),
        opening_prices_df,
    )


def test_shortlist_excludes_outbid_candidates(spark):
    assert_same_rows(
        build_auction_contenders(spark).select("msg_id", "pid").collect(),
        [(1, "a"), (1, "b"), (2, "c")],
    )


def test_shortlist_includes_all_winners(spark, either_size):
    candidates_df = build_auction_contenders(spark)
    for computed_scores, expected_pid in ((True, "a"), (False, "b")):
        winners_df = select_winners(candidates_df, ["msg_id"], computed_scores).select(
            "msg_id", "pid", "bid_price"
        )
        assert_same_rows(winners_df.collect(), [(1, expected_pid, 2.0), (2, "c", 5.0)])


def test_scores_above_avoids_shuffle_when_broadcasting(spark, either_size, capsys):
    products_df = create_small_df(
        spark,
        [("b", vec(1)), ("a", vec(24, 7)), ("c", vec(0, 1))],
        "pid string, vec array<double>",
    )
    users = [("u", vec(2)), ("far", vec(-1)), ("zero", vec()), ("v", vec(0, 3))]
    events_df = Catalogue(products_df).scores_above(
        create_small_df(spark, users, "uid string, vec array<double>"), 0.9
    )
    assert ("Exchange" in get_query_plan(events_df, capsys)) == (
        joins.BROADCAST_BYTES == 0
    )
    actual = events_df.select(
        "uid", F.map_keys("scores"), F.map_values("scores")
    ).collect()
    assert_same_rows(actual, [("u", ["a", "b"], [0.96, 1.0]), ("v", ["c"], [1.0])])


def test_single_long_node_name_does_not_prevent_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    nodes_df = create_small_df(
        spark, [("x" * 1000,), *((f"n{n}",) for n in range(100))], "node string"
    )
    edges = DirectedEdges(
        nodes_df.selectExpr("node AS src", "'hub' AS dst", "1 AS weight")
    )
    propagated_df = edges.carry(nodes_df.withColumn("x", F.lit(2)))
    assert "strategy=broadcast" in get_query_plan(propagated_df, capsys)
    assert propagated_df.collect() == [("hub", 202)]


def test_stored_topics_use_zstd_compression(spark, tmp_path):
    StoredTopic(spark, str(tmp_path)).publish(
        spark.range(0, 5, 1, 1), 0, F.lit("{}"), F.timestamp_seconds("id")
    )
    [part_file] = tmp_path.glob("part*/*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(3).compression == "ZSTD"
