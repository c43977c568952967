"""Test the Pitman-Yor sampler against exact enumeration and the scores against brute force. The texts are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.llm import queries, restaurants, token_blocks
from bidwright.llm.language_model import score_documents
from bidwright.llm.restaurants import PitmanYor
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    create_df,
    generate_text,
    get_sample_folder,
    read_sample_rows,
)

PRIOR = PitmanYor(discount=0.7, strength=2.0)


def unigram_baseline(rows, is_training_doc):
    tokenized = [[*split_lowercase_words(text), " "] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized)
        if is_training_doc(row[0])
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            row[0],
            len(tokens),
            sum(t in counts for t in tokens),
            n_train_tokens,
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for row, tokens in zip(rows, tokenized)
    ]


def compute_table_count_probabilities(n_customers, parent_prob):
    """Return the table-count distribution for one dish by enumerating all Chinese restaurant process seatings."""
    seatings = Counter({(): 1.0})
    for _ in range(n_customers):
        previous_seatings, seatings = seatings, Counter()
        for sizes, weight in previous_seatings.items():
            seatings[*sizes, 1] += (
                weight * (PRIOR.strength + PRIOR.discount * len(sizes)) * parent_prob
            )
            for i, size in enumerate(sizes):
                seatings[*sizes[:i], size + 1, *sizes[i + 1 :]] += weight * (
                    size - PRIOR.discount
                )
    return (
        np.bincount(list(map(len, seatings)), list(seatings.values()))
        / seatings.total()
    )


def test_sampler_converges_to_table_count_posterior():
    rng = np.random.default_rng(0)
    customers = np.full(40_000, 7)
    tables = np.ones_like(customers)
    for _ in range(12):
        tables = PRIOR.draw_tables(
            customers, 0.3 * PRIOR.draw_openness(tables, rng), rng
        )
    assert np.bincount(tables) / len(tables) == pytest.approx(
        compute_table_count_probabilities(7, 0.3), abs=0.01
    )


@pytest.mark.parametrize("appeal", [0.01, 3.0, 80.0, 5000.0])
def test_large_count_approximation_matches_exact_sampler(monkeypatch, appeal):
    rng = np.random.default_rng(0)
    customers = np.full(4000, 600)
    approximate = PRIOR.draw_tables(customers, appeal, rng)
    monkeypatch.setattr(restaurants, "EXACT_CUSTOMERS", 600)
    exact = PRIOR.draw_tables(customers, appeal, rng)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.05)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.05)


def test_learns_word_order_across_shards_and_scores_edge_cases(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(token_blocks, "SHARD_TOKENS", 700)
    training_rows = [
        (seed, generate_text(seed, 60, vocabulary=8) + " w0 W1" * 6)
        for seed in range(80)
    ] + [(0, "rare")] * 2
    next_words = [*(f"w{i}" for i in range(8)), "rare", "unknown"]
    eval_texts = [
        "",
        "w0",
        *(f"{prefix}{word}" for prefix in ("", "w0 ") for word in next_words),
    ]
    rows = [
        *training_rows,
        *enumerate([*eval_texts, *EDGE_CASE_TEXTS], 1000),
        (None, "w1"),
    ]
    docs_df = create_df(spark, rows, also=["trains", "score"])
    scored = score_documents(
        docs_df, F.col("doc_id") < 1000, burn_in=1, samples=2
    ).collect()

    expected = unigram_baseline(
        rows, lambda doc_id: doc_id is not None and doc_id < 1000
    )
    assert_same_rows(
        [
            (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
            for r in scored
        ],
        expected,
    )
    prob_by_text = {
        text: 10**row.score
        for doc_id, text in enumerate(eval_texts, 1000)
        for row in scored
        if row.doc_id == doc_id
    }
    assert (
        prob_by_text["w0 w1"]
        > 20 * prob_by_text["w0 w2"]
        > 20 * prob_by_text["w0 unknown"]
        > 0
    )
    assert sum(prob_by_text.values()) < 1


def test_scores_match_closed_form_without_repeated_tokens(spark):
    rows = [(1, "a b"), (2, "a c")]
    scores_df = score_documents(
        create_df(spark, rows), F.col("doc_id") == 1, PRIOR, PRIOR, burn_in=0, samples=2
    )
    score_by_id = dict(scores_df.select("doc_id", "score").collect())
    unknown_prob = (2 + 0.7 * 3) / 4 / (2 + 3)
    unigram_prob = 0.3 / (2 + 3) + unknown_prob
    backoff = (2 + 0.7) / (2 + 1)
    bigram_prob = 0.3 / (2 + 1) + backoff * unigram_prob
    assert bigram_prob + backoff * (2 * unigram_prob + unknown_prob) == pytest.approx(1)
    assert score_by_id == pytest.approx(
        {
            1: 3 * math.log10(bigram_prob),
            2: math.log10(bigram_prob * backoff * unknown_prob * unigram_prob),
        }
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b")], [(3, 0, 0.0, 0.0)])]
)
def test_empty_training_set(spark, rows, expected):
    scores_df = score_documents(
        create_df(spark, rows), F.lit(False), burn_in=0, samples=1
    )
    assert_same_rows(
        scores_df.select("n_tokens", "n_known", "base_score", "score").collect(),
        expected,
    )


def test_query_beats_baseline_on_held_out_documents(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.01")
    ]
    scored = queries.language_model_scores(spark, get_sample_folder("sf0.01")).collect()
    expected = unigram_baseline(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10
    )
    assert_same_rows(
        [
            (r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
            for r in scored
        ],
        expected,
    )
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )
