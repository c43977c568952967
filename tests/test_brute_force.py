"""Compare sequential and iterative jobs against brute-force Python reference implementations."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from bidwright.learning.segments import interest_axes
from bidwright.learning.win_probability import win_probability_model
from bidwright.plans.auctions import budget_capped_replay
from bidwright.plans.audiences import audience_expansion_walk
from bidwright.plans.feeds import winning_bids_publish
from bidwright.plans.network import consumer_influence_rank
from tests.compare import assert_same_rows, query
from tests.tables import parametrize_data

AUCTIONS_SQL = """
    SELECT msg_id, uid, arrived, list((pid, bid_price) ORDER BY place)
    FROM entrants GROUP BY ALL ORDER BY arrived, msg_id
"""


def compute_expected_capped_winners(folder):
    last_shown, winners = {}, []
    for msg_id, uid, arrival_time, ranking in query(folder, AUCTIONS_SQL):
        for pid, price in ranking:
            if arrival_time - last_shown.get((uid, pid), datetime.min) >= timedelta(
                hours=1
            ):
                last_shown[uid, pid] = arrival_time
                winners.append((msg_id, uid, arrival_time, pid, price))
                break
    return winners


@pytest.mark.parametrize(
    "budget", [20.0, pytest.param(500.0, marks=pytest.mark.thorough)]
)
@parametrize_data("awkward")
def test_budget_cap(spark, data, budget):
    rankings_by_hour = defaultdict(list)
    for _, _, arrival_time, ranking in query(data, AUCTIONS_SQL):
        rankings_by_hour[
            arrival_time.replace(minute=0, second=0, microsecond=0)
        ].append(ranking)
    total_spend, expected = Counter(), []
    for hour, rankings in rankings_by_hour.items():
        winning_prices = defaultdict(list)
        for ranking in rankings:
            for pid, price in [
                bid for bid in ranking if round(total_spend[bid[0]], 6) < budget
            ][:1]:
                winning_prices[pid].append(price)
        for pid, prices in winning_prices.items():
            total_spend[pid] += sum(prices)
            expected.append((pid, hour, len(prices), sum(prices), total_spend[pid]))
    assert_same_rows(budget_capped_replay(spark, data, budget).collect(), expected)


@parametrize_data("awkward")
def test_influence_rank_matches_pagerank(spark, data):
    adjacency = defaultdict(list)
    for a, b in query(data, "SELECT uid_a, uid_b FROM user_links"):
        adjacency[a].append(b)
        adjacency[b].append(a)
    rank = {uid: 1 / len(adjacency) for uid in adjacency}
    for _ in range(20):
        rank = {
            uid: 0.15 / len(adjacency)
            + 0.85 * sum(rank[v] / len(adjacency[v]) for v in adjacency[uid])
            for uid in adjacency
        }
    expected = [(uid, len(adjacency[uid]), rank[uid]) for uid in adjacency]
    assert_same_rows(consumer_influence_rank(spark, data).collect(), expected)


@pytest.mark.parametrize("steps", [20, pytest.param(5, marks=pytest.mark.thorough)])
@parametrize_data("sf0.001")
def test_audience_expansion_matches_random_walk_with_restart(spark, data, steps):
    adjacency = defaultdict(list)
    for uid, pid in query(
        data, "SELECT DISTINCT uid, pid FROM wins WHERE uid IS NOT NULL AND pid <> ''"
    ):
        adjacency["user", uid].append(("product", pid))
        adjacency["product", pid].append(("user", uid))
    seed = min(
        (node for node in adjacency if node[0] == "product"),
        key=lambda n: (-len(adjacency[n]), n),
        default=None,
    )
    mass = {seed: 1.0}
    for _ in range(steps):
        previous_mass, mass = mass, Counter({seed: 0.15})
        for node, node_mass in previous_mass.items():
            for neighbour in adjacency[node]:
                mass[neighbour] += 0.85 * node_mass / len(adjacency[node])
    new_nodes = set(mass) - {seed, *adjacency[seed]}
    expected = [
        (node_id, seed[1], mass[node_type, node_id])
        for node_type, node_id in new_nodes
        if node_type == "user"
    ]
    assert_same_rows(audience_expansion_walk(spark, data, steps).collect(), expected)


@parametrize_data("awkward")
def test_win_model_minimises_regularised_log_loss(spark, data):
    examples = query(
        data,
        """SELECT 1, ln(bid_price), ln(count(*) OVER (PARTITION BY msg_id)),
                  (row_number() OVER (PARTITION BY msg_id ORDER BY rank_value DESC, pid) = 1)::INTEGER
           FROM candidates WHERE score > 0 AND bid_price > 0""",
    )
    rows = win_probability_model(spark, data).collect()
    if not examples:
        assert not rows
        return
    features = np.array(examples)[:, :3]
    labels = np.array(examples)[:, 3]
    ridge = np.diag([0, 0.001, 0.001])
    weights = np.zeros(3)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            labels
        ) + ridge
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(labels) + ridge @ weights,
        )
    assert [row.term for row in rows] == ["intercept", "log_price", "log_entrants"]
    assert {row.n_examples for row in rows} == {len(labels)}
    assert [row.coefficient for row in rows] == pytest.approx(weights, abs=1e-9)


@parametrize_data("awkward", "sf0.01")
def test_interest_axes_are_eigenvectors(spark, data):
    vectors = np.array(
        [vector for (vector,) in query(data, "SELECT vec FROM valid_ticks")]
    )
    rows = interest_axes(spark, data).collect()
    if not len(vectors):
        assert not rows
        return
    covariance = np.cov(vectors.T)
    variances = np.linalg.eigvalsh(covariance)[::-1]
    expected = zip(
        range(1, 11), variances.tolist(), (variances / variances.sum()).tolist()
    )
    assert_same_rows([row[:3] for row in rows], expected)
    directions = np.array([row.direction for row in rows])
    assert directions @ covariance == pytest.approx(
        directions * variances[:, None], abs=1e-8
    )
    assert directions @ directions.T == pytest.approx(np.eye(10), abs=1e-9)
    assert (directions.max(axis=1) > -directions.min(axis=1)).all()


@parametrize_data("awkward")
def test_published_winning_bids_round_trip(spark, data):
    rows = winning_bids_publish(spark, data).collect()
    assert_same_rows(
        [row[:4] for row in rows], query(data, "SELECT pid, uid, price, ts FROM wins")
    )
    for row in rows:
        fields = json.loads(row.payload)
        fields["ts"] = datetime.fromisoformat(fields["ts"])
        assert fields == {
            "pid": row.pid,
            "uid": row.uid,
            "price": row.price,
            "ts": row.ts,
        }
    assert (
        len({row.payload for row in rows})
        == len({row.msg_key for row in rows})
        == len({row[4:] for row in rows})
    )
