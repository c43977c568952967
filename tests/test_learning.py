"""Tests that models produce valid output on any dataset and beat their baselines when the data has enough signal."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from bidwright.learning.forecast import revenue_forecast
from bidwright.learning.recommendations import product_recommendations
from bidwright.learning.segments import consumer_segments
from bidwright.learning.states import state_from_words
from bidwright.learning.tags import interests_from_tags
from bidwright.learning.themes import tag_topic_model
from bidwright.plans.network import consumer_communities
from tests.compare import assert_same_rows, query, load_unit_vectors
from tests.tables import parametrize_data, tick, vec, write_tables


def test_users_with_parallel_vectors_share_a_segment(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        vector_ticks=[tick(n, 0, 0, f"u{n}", vec(3 * n, 4 * n)) for n in range(3)],
    )
    assert_same_rows(
        consumer_segments(spark, folder).collect(),
        [("u1", 0, 0.0, None), ("u2", 0, 0.0, None)],
    )


@parametrize_data("sf0.01")
def test_communities_have_high_modularity(spark, data):
    uids, vectors = load_unit_vectors(data, "user_sums")
    rows = sorted(consumer_communities(spark, data).collect())
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.uid)
    assert [row.uid for row in rows] == uids
    assert all(
        row[1:] == (members[row.community][0], len(members[row.community]))
        for row in rows
    )
    assert sorted(consumer_communities(spark, data).collect()) == rows

    if len(uids) >= 500:
        similarities = (vectors @ vectors.T).round(9)
        np.fill_diagonal(similarities, -2)
        knn_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :10]
        edges = {
            (min(a, b), max(a, b))
            for a, neighbours in enumerate(knn_indices)
            for b in neighbours
        }
        internal_edge_fraction = np.mean(
            [rows[a].community == rows[b].community for a, b in edges]
        )
        degree_by_community = Counter(
            rows[node].community for edge in edges for node in edge
        )
        assert (
            internal_edge_fraction
            - sum((n / (2 * len(edges))) ** 2 for n in degree_by_community.values())
            >= 0.75
        )


@parametrize_data("sf0.01")
def test_recommendations_beat_popularity_baseline(spark, data):
    sql = "SELECT uid, pid, ts > max(ts) OVER () - INTERVAL 24 HOUR FROM wins WHERE uid IS NOT NULL AND pid <> ''"
    wins = query(data, sql)
    seen_by_uid = defaultdict(set)
    recommendations = defaultdict(list)
    holdout_pairs = {(uid, pid) for uid, pid, is_holdout in wins if is_holdout}
    for uid, pid, _ in (win for win in wins if not win[2]):
        seen_by_uid[uid].add(pid)
    audience_sizes = Counter(pid for pids in seen_by_uid.values() for pid in pids)
    for row in sorted(product_recommendations(spark, data).collect()):
        recommendations[row.uid].append(row)

    popular_pids = sorted(audience_sizes, key=lambda pid: (-audience_sizes[pid], pid))
    hits = 0
    baseline_hits = 0
    assert set(recommendations) <= set(seen_by_uid)
    for uid, seen_pids in seen_by_uid.items():
        eligible_pids, rows = [
            pid for pid in popular_pids if pid not in seen_pids
        ], recommendations[uid]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(eligible_pids)) + 1)
        )
        assert len({row.pid for row in rows} & set(eligible_pids)) == len(rows)
        assert all(
            math.inf > a.score >= b.score > -math.inf for a, b in zip(rows, rows[1:])
        )
        hits += sum((uid, row.pid) in holdout_pairs for row in rows)
        baseline_hits += sum((uid, pid) in holdout_pairs for pid in eligible_pids[:10])
    if len(wins) >= 5000:
        assert hits >= 3 * baseline_hits


@parametrize_data("sf0.01")
def test_state_classifier_beats_majority_class_baseline(spark, data):
    sql = "SELECT DISTINCT uid, nullif(p.state, '') FROM valid_messages LEFT JOIN user_profiles p USING (uid)"
    labels = dict(query(data, sql))
    train_labels = {
        uid: s
        for uid, s in labels.items()
        if s and hashlib.md5(uid.encode()).hexdigest()[0] not in "012"
    }
    rows = state_from_words(spark, data).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [item for item in labels.items() if item[0] not in train_labels],
    )
    assert {row.predicted_state for row in rows} <= (
        set(train_labels.values()) or {None}
    )
    if len(train_labels) >= 500:
        holdout_rows, [(majority_class, _)] = [
            row for row in rows if row.known_state
        ], Counter(train_labels.values()).most_common(1)
        accuracy = np.mean(
            [row.known_state == row.predicted_state for row in holdout_rows]
        )
        assert (
            accuracy
            > np.mean([row.known_state == majority_class for row in holdout_rows]) + 0.3
        )


@parametrize_data("awkward", "sf0.01", "sf0.1")
def test_forecast_beats_mean_baseline(spark, data):
    sql = "SELECT state, hour, coalesce(sum(price), 0) FROM wins GROUP BY ALL"
    revenue = {row[:2]: row[2] for row in query(data, sql)}
    hours = sorted(hour for _, hour in revenue)
    holdout_hours = [
        last_hour - timedelta(hours=offset)
        for last_hour in hours[-1:]
        for offset in range(24)
    ]
    train_totals = Counter()
    for (state, hour), amount in revenue.items():
        if hour < holdout_hours[-1]:
            train_totals[state] += amount
    rows = revenue_forecast(spark, data).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, h, revenue.get((s, h), 0.0)) for s in train_totals for h in holdout_hours],
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    if (n_wins := query(data, "SELECT count(*) FROM wins")[0][0]) >= 5000:
        n_hours = (holdout_hours[-1] - hours[0]) / timedelta(hours=1)
        baseline_error = sum(
            (row.actual - train_totals[row.state] / n_hours) ** 2 for row in rows
        )
        error = sum((row.actual - row.forecast) ** 2 for row in rows)
        assert error < (0.5 if n_wins >= 50_000 else 0.9) * baseline_error


@parametrize_data("sf0.01")
def test_topic_model_beats_unigram_baseline(spark, data):
    sql = """SELECT uid, tag, count(*)
             FROM (SELECT uid, unnest(topic) AS tag FROM (SELECT DISTINCT * FROM tag_ticks))
             WHERE uid <> '' AND tag <> '' GROUP BY ALL"""
    user_tag_counts = query(data, sql)
    tag_counts = Counter()
    for _, tag, n in user_tag_counts:
        tag_counts[tag] += n
    rows = tag_topic_model(spark, data).collect()
    expected = [
        (topic, tag, n / tag_counts.total())
        for topic in range(20)
        for tag, n in tag_counts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)

    topic_mass = Counter()
    tag_gain = defaultdict(lambda: np.zeros(20))
    user_gain = defaultdict(lambda: np.zeros(20))
    for topic, tag, base_rate, probability in rows:
        assert probability >= 0
        topic_mass[topic] += probability
        tag_gain[tag][topic] = math.log((probability + base_rate) / (2 * base_rate))
    assert all(abs(total - 1) < 1e-9 for total in topic_mass.values())
    for uid, tag, n in user_tag_counts:
        user_gain[uid] += n * tag_gain[tag]
    if len(tag_counts) > 50:
        assert (
            sum(gains.max() for gains in user_gain.values()) / tag_counts.total() >= 0.8
        )


@parametrize_data("awkward", "sf0.01")
def test_interests_from_tags_beats_mean_vector_baseline(spark, data):
    sql = "SELECT DISTINCT uid FROM tag_ticks WHERE uid <> '' AND len(list_filter(topic, lambda tag: tag <> '')) > 0"
    uids = {uid for (uid,) in query(data, sql)}
    known_vectors = dict(zip(*load_unit_vectors(data, "user_sums")))
    train_uids = {
        uid
        for uid in uids & known_vectors.keys()
        if hashlib.md5(uid.encode()).hexdigest()[0] not in "012"
    }
    rows = interests_from_tags(spark, data).collect()
    assert sorted(row.uid for row in rows) == sorted(uids - train_uids)
    assert all(np.linalg.norm(row.predicted_vec) == pytest.approx(1) for row in rows)
    holdout_rows = [row for row in rows if row.uid in known_vectors]
    assert all(
        row.known_vec == pytest.approx(known_vectors[row.uid]) for row in holdout_rows
    )
    if len(train_uids) >= 200:
        mean_vector = np.mean([known_vectors[uid] for uid in train_uids], axis=0)
        gains = [
            np.dot(
                row.known_vec,
                row.predicted_vec - mean_vector / np.linalg.norm(mean_vector),
            )
            for row in holdout_rows
        ]
        assert np.mean(gains) >= 0.2
