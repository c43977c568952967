"""Compare shared operators against brute-force results on both the broadcast and shuffle paths."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.operators import joins, overlap
from bidwright.operators.auction import select_winners
from bidwright.operators.catalogue import Catalogue
from bidwright.operators.embedding import Vocabulary
from bidwright.operators.graph import DirectedEdges, connected_components
from bidwright.operators.joins import LookupTable
from bidwright.operators.periods import price_periods
from bidwright.operators.ranking import with_row_number, top_per_group
from bidwright.session import settings, create_small_df
from tests.compare import assert_same_rows
from tests.tables import at, vec

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_vectors_df(spark, id_col, vectors_by_id):
    return create_small_df(
        spark, list(vectors_by_id.items()), f"{id_col} string, vec array<double>"
    )


def cosine(a, b):
    return (
        float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))
        if any(a) and any(b)
        else None
    )


def rank_top_k(scores, k):
    """Return (id, score, rank) for the top `k` entries of an ID-to-score mapping, breaking ties by ID."""
    top_k = sorted(
        (
            (-round(score, 9), item_id, score)
            for item_id, score in scores.items()
            if score is not None
        )
    )[:k]
    return [(item_id, score, rank) for rank, (_, item_id, score) in enumerate(top_k, 1)]


@pytest.fixture
def crowd():
    """Return clustered user vectors, about a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4, 10))[rng.integers(4, size=80)] + rng.normal(
        scale=0.12, size=(80, 10)
    )
    return {
        f"u{n:03d}": vector.tolist()
        for n, vector in enumerate(rng.permutation([*vectors, *[vectors[0]] * 40]))
    }


def test_catalogue_matches_brute_force(spark, crowd, either_size):
    users = {**crowd, "nobody": vec()}
    products = {
        "zero": vec(),
        **{f"p{uid}": vector for uid, vector in list(crowd.items())[:20]},
    }
    scores = {
        (uid, pid): cosine(users[uid], products[pid])
        for uid in users
        for pid in products
    }
    expected = [(*pair, value) for pair, value in scores.items()]
    catalogue = Catalogue(create_vectors_df(spark, "pid", products))
    users_df = create_vectors_df(spark, "uid", users)

    assert_same_rows(catalogue.score_all(users_df).collect(), expected)
    assert_same_rows(
        catalogue.above(users_df, 0.9).collect(),
        [row for row in expected if (row[2] or 0) > 0.9],
    )
    assert_same_rows(
        catalogue.below(users_df, 0.3).collect(),
        [row for row in expected if (row[2] or 1) < 0.3],
    )
    top_per_user = [
        (uid, *entry)
        for uid in users
        for entry in rank_top_k({pid: scores[uid, pid] for pid in products}, 3)
    ]
    top_items_df = catalogue.best_items(users_df, ["uid"], 3, keep_unmatched=True)
    assert_same_rows(top_items_df.collect(), [*top_per_user, ("nobody", None, None, 1)])
    assert_same_rows(
        catalogue.best_items(users_df, ["uid"], 3, above=0.9).collect(),
        [r for r in top_per_user if r[2] > 0.9],
    )
    top_per_product = [
        (pid, *entry)
        for pid in products
        for entry in rank_top_k({uid: scores[uid, pid] for uid in users}, 5)
    ]
    assert_same_rows(catalogue.best_rows(users_df, 5).collect(), top_per_product)


def test_similarity_threshold_is_exclusive_and_scale_invariant(spark):
    products = {
        "plain": vec(3, 4),
        "huge": vec(3 * 2.0**900, 4 * 2.0**900),
        "tiny": vec(3 * 2.0**-900, 4 * 2.0**-900),
    }
    catalogue = Catalogue(create_vectors_df(spark, "pid", products))
    user_df = create_vectors_df(spark, "uid", {"u": vec(1)})
    assert_same_rows(
        catalogue.above(user_df, 0.599).collect(), [("u", pid, 0.6) for pid in products]
    )
    assert (
        catalogue.above(user_df, 0.6).isEmpty()
        and catalogue.below(user_df, 0.6).isEmpty()
    )


def test_connected_components_handles_long_chains(spark, either_size):
    chain = [(f"a{n:03d}", f"a{n + 1:03d}") for n in range(60)]
    star = [(f"b{n:03d}", "b999") for n in range(40)]
    edges_df = create_small_df(
        spark, [*chain, *star, ("c1", "c2"), ("c2", "c1")], "a string, b string"
    )
    labels = connected_components(edges_df).collect()
    assert len(labels) == 61 + 41 + 2
    assert (
        len({(node[0], component) for node, component in labels})
        == len({row.component for row in labels})
        == 3
    )


def test_edges_propagate_weighted_sums(spark, either_size):
    rows = [("hub", f"n{n}", 0.5) for n in range(80)] + [("other", "n0", 2.0)]
    edges = DirectedEdges(
        create_small_df(spark, rows, "src string, dst string, weight double")
    )
    propagated_df = edges.carry(
        create_small_df(spark, [("hub", 4.0), ("other", 3.0)], "node string, x double")
    )
    assert_same_rows(
        propagated_df.collect(), [("n0", 8.0), *((f"n{n}", 2.0) for n in range(1, 80))]
    )


def test_embedding_sums_all_in_vocabulary_tokens(spark, either_size):
    vocabulary = Vocabulary(
        create_vectors_df(spark, "word", {"a": vec(1), "b": vec(0, 2)})
    )
    rows = [
        (1, ["a", "b", "a"]),
        (2, None),
        (3, ["a", "A", None]),
        (4, ["zzz"]),
        (5, []),
    ]
    texts_df = create_small_df(spark, rows, "id int, words array<string>")
    expected = [(1, vec(2, 2), 3), (3, vec(1), 1)]
    assert_same_rows(vocabulary.embed(texts_df, ["id"]).collect(), expected)
    assert_same_rows(
        vocabulary.embed_each(texts_df).collect(),
        expected + [(n, vec(), 0) for n in (2, 4, 5)],
    )
    assert vocabulary.embed_each(texts_df.withColumn("id", F.lit(0))).count() == len(
        rows
    )


def test_auction_winner_selection(spark):
    rows = [(1, "p1", 0.95, 2.0), (1, "p2", 0.92, 3.0), (1, "p3", 0.99, None)]
    rows += [(2, "p9", 1.0, 1.0), (2, "p10", 0.5, 2.0)]
    rows += [(3, "p1", 0.95, 0.0), (3, "p2", -1.0, 3.0), (4, "p1", -1.0, -2.0)]
    candidates_df = create_small_df(
        spark, rows, "msg_id int, pid string, score double, bid_price double"
    )
    expected = [
        (1, "p2", 0.92, 3.0, 2.76),
        (2, "p10", 0.5, 2.0, 1.0),
        (4, "p1", -1.0, -2.0, 2.0),
    ]
    assert_same_rows(select_winners(candidates_df, ["msg_id"]).collect(), expected)


def test_price_periods_across_minutes(spark):
    rng = Random(0)
    bids = [
        ("p", at(second), float(rng.random() < 0.2))
        for second in sorted(rng.sample(range(3000), 250))
    ]
    runs = [list(run) for _, run in groupby(bids, key=lambda row: row[2])]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    expected = [
        ("p", run[0][1], end_time, run[0][2], len(run))
        for run, end_time in zip(runs, end_times)
    ]
    periods_df = price_periods(
        create_small_df(spark, bids, "pid string, ts timestamp, bid_price double")
    )
    assert_same_rows(periods_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffle_lookup_spreads_hot_keys_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2000)
    skewed_df = spark.range(0, 120_000, 1, 32).selectExpr(
        "if(id % 3 = 0, nullif(id % 999, 3), id % 3) AS key"
    )
    lookup_df = spark.range(2, 500).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, STATIC_PLAN_CONF):
        joined_df = LookupTable(lookup_df, "key").join(skewed_df, how)
        expected_df = skewed_df.join(lookup_df, "key", how)
        assert_same_rows(
            *(
                df.groupBy(*df.columns).count().collect()
                for df in (joined_df, expected_df)
            )
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 30_000


def test_all_hot_keys_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    hot_keys_df = joins.find_hot_keys(
        spark.range(30_000).selectExpr("if(id < 25000, id % 1000, id) AS key"), ["key"]
    )
    assert hot_keys_df.groupBy("n_shards").count().collect() == [(3, 1000)]


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark):
    df = spark.range(0, 9000, 1, 6).selectExpr("if(id % 3 = 0, 4000, id) AS value")
    with settings(spark, STATIC_PLAN_CONF):
        numbered_df = with_row_number(df, [F.desc("value")], "seq")
    assert len(numbered_df.inputFiles()) > 4
    expected = enumerate(sorted((row.value for row in df.collect()), reverse=True), 1)
    assert sorted(numbered_df.select("seq", "value").collect()) == list(expected)


def test_top_per_group_handles_large_groups(spark):
    top_df = top_per_group(
        spark.range(0, 30_000, 1, 4).selectExpr("id % 2 AS side", "id"),
        ["side"],
        ["id"],
        1500,
    )
    assert_same_rows(top_df.collect(), [(n % 2, n, n // 2 + 1) for n in range(3000)])


def test_overlap_of_sets_exceeding_sketch_size(spark):
    ranges = {
        "a": (0, 60_000),
        "b": (40_000, 100_000),
        "c": (99_000, 160_000),
        "d": (0, 9000),
    }
    sets_df = create_small_df(
        spark,
        [(name, *bounds) for name, bounds in ranges.items()],
        "name string, low int, high int",
    )
    overlaps_df = overlap.find_overlapping_sets(
        sets_df.selectExpr("name", "explode(sequence(low, high - 1)) AS member"), 0.07
    )
    jaccard_by_pair = {row[:2]: row.share for row in overlaps_df.collect()}
    assert jaccard_by_pair == pytest.approx(
        {("a", "b"): 0.2, ("a", "d"): 0.15}, abs=0.02
    )


def test_candidate_pairs_excludes_sets_sharing_only_a_high_frequency_member(spark):
    sets = [(f"s{n:03d}", [-1, *range(100 * n, 100 * n + 50)]) for n in range(200)] + [
        ("twin", [-1, *range(40, 90)])
    ]
    sketches_df = create_small_df(spark, sets, "name string, hashes array<bigint>")
    assert overlap.candidate_pairs(sketches_df, 0.07).collect() == [("s000", "twin")]
