"""Tests that approximate jobs match the exact results within their error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from bidwright.plans.audiences import approx_audience_overlap, approx_product_reach
from bidwright.plans.bids import approx_bid_quantiles
from bidwright.plans.network import approx_lookalike_users
from bidwright.plans.texts import approx_detect_events
from tests.compare import query, load_unit_vectors
from tests.tables import parametrize_data

IMPRESSIONS_SQL = "FROM wins WHERE uid IS NOT NULL AND pid <> ''"


@parametrize_data("awkward", "sf0.1")
def test_reach(spark, data):
    sql = f"SELECT pid, ts::DATE AS d, count(*), count(DISTINCT uid) {IMPRESSIONS_SQL} GROUP BY pid, ROLLUP (d)"
    exact = {row[:2]: row[2:] for row in query(data, sql)}
    rows = approx_product_reach(spark, data).collect()
    assert len(rows) == len(exact)
    for pid, day, n_ads, reach in rows:
        assert (n_ads, reach) == (
            exact[pid, day][0],
            pytest.approx(exact[pid, day][1], rel=0.05, abs=2),
        )


@parametrize_data("huge", "sf0.1")
def test_audience_overlap(spark, data):
    audiences = {
        pid: set(uids)
        for pid, uids in query(
            data, f"SELECT pid, list(uid) {IMPRESSIONS_SQL} GROUP BY pid"
        )
    }
    exact = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(sorted(audiences), 2)
    }
    rows = approx_audience_overlap(spark, data).collect()
    estimates = {(a, b): jaccard for a, b, jaccard in rows}
    assert len(estimates) == len(rows)
    assert all(pair in estimates for pair, jaccard in exact.items() if jaccard >= 0.1)
    assert all(
        exact[pair] >= 0.04 and abs(jaccard - exact[pair]) < 0.03
        for pair, jaccard in estimates.items()
    )


@parametrize_data("awkward", "sf0.1")
def test_bid_quantiles(spark, data):
    sql = "SELECT pid, list(bid_price ORDER BY bid_price) FROM valid_bids GROUP BY ROLLUP (pid) HAVING count(*) > 0"
    prices = dict(query(data, sql))
    rows = approx_bid_quantiles(spark, data).collect()
    assert len(rows) == len(prices)
    for pid, n, *estimates in rows:
        assert n == len(prices[pid]) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in [
                p
                for rank, p in enumerate(prices[pid], 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]


def word_counts(folder):
    sql = "SELECT word, count(*) FROM (SELECT unnest(words) AS word FROM valid_messages) GROUP BY word"
    return dict(query(folder, sql))


@parametrize_data("huge", "sf0.01")
def test_lookalikes(spark, data):
    uids, vectors = load_unit_vectors(data, "user_sums")
    index_by_uid = {uid: n for n, uid in enumerate(uids)}
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -2)
    neighbours_by_uid, hits = defaultdict(list), 0
    for uid, rank, neighbour, score in sorted(
        approx_lookalike_users(spark, data).collect()
    ):
        assert (
            abs(score - similarities[index_by_uid[uid], index_by_uid[neighbour]]) < 1e-9
        )
        hits += (similarities[index_by_uid[uid]] > score + 1e-9).sum() < 10
        neighbours_by_uid[uid].append((-round(score, 9), neighbour))
        assert rank == len(neighbours_by_uid[uid]) <= 10
    assert all(
        neighbours == sorted(set(neighbours))
        for neighbours in neighbours_by_uid.values()
    )
    assert hits >= 0.97 * len(uids) * min(10, len(uids) - 1)
