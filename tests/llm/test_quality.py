"""Test the quality rules against brute force and the classifier on held-out labels. Noisy and clean texts are synthetic."""

import base64
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bidwright.llm import byte_network, quality_model, queries
from bidwright.llm.byte_network import ByteNetwork, fit_network
from bidwright.llm.quality_model import score_quality, train_quality_model
from bidwright.llm.quality_rules import apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    split_words,
)

LABEL_SCHEMA = "doc_id long, label int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def labels():
    return {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }


@pytest.fixture(scope="module")
def network():
    texts = [generate_text(seed, 40) + " ####" * (seed % 2) for seed in range(60)]
    return fit_network(
        pa.array(texts), np.arange(1, 61) % 2, steps=120, label_noise=0.03, seed=0
    )


def test_rule_counts_and_filter_results_on_sample_documents(spark, labels):
    result = queries.quality_rule_verdicts(spark, get_sample_folder("sf0.01")).collect()
    docs = read_sample_rows("documents", "sf0.01")
    assert_same_rows(
        [row[:7] for row in result],
        [(doc["doc_id"], *compute_expected_counts(doc["text"])) for doc in docs],
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert all(
        row.kept
        for row in result
        if labels.get(row.doc_id) == 1 and not row.base_failed
    )


def test_compression_ratio_bounds_reject_text_missed_by_count_rules(spark, labels):
    high_quality_texts = [
        doc["text"]
        for doc in read_sample_rows("documents", "sf0.01")
        if labels.get(doc["doc_id"])
    ]
    clean_text = max(high_quality_texts, key=len)[:8000]
    random_text = base64.encodebytes(random.Random(0).randbytes(4500)).decode()
    repetitive_text = " ".join(f"entry-number-{n:06d}-of-the-list" for n in range(220))
    expected_reasons = {
        clean_text: None,
        random_text: "incompressible",
        repetitive_text: "repetitive",
        clean_text + random_text: "incompressible",
        clean_text + repetitive_text: "repetitive",
        "a #1\n \n \na #1\na #1\r\n<é>": "too_few_words",
        **{
            text: "repeated_words" if text == EDGE_CASE_TEXTS[-1] else "too_few_words"
            for text in EDGE_CASE_TEXTS
        },
    }
    docs_df = create_df(
        spark,
        [(None, text) for text in [*expected_reasons, clean_text]],
        also=["KEPT", "n_words"],
    )
    result = apply_quality_rules(docs_df).collect()
    assert (
        len(result) == len(expected_reasons) + 1
        and {row.text: row.reason for row in result} == expected_reasons
    )
    assert_extra_columns_preserved(result)
    for row in result:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == compute_expected_counts(row.text) and row.kept == (
            row.reason is None
        )
        assert row.min_ratio < row.compression_ratio < row.max_ratio or not (
            row.text or ""
        ).startswith(clean_text)
    assert apply_quality_rules(create_df(spark, [])).collect() == []


def test_gradient_matches_finite_difference(network):
    float64_network = ByteNetwork(*(param.astype(np.float64) for param in network))
    texts, targets = pa.array([generate_text(1, 100) + " ##", "loop " * 30]), np.array(
        [1, 0]
    )
    gradient = float64_network.gradient(
        texts, targets, 0.03, np.ones((2, byte_network.FILTERS))
    )
    direction = [
        np.random.default_rng(0).normal(size=param.shape) for param in float64_network
    ]

    def compute_loss(step):
        noisy_probs = 0.03 + 0.94 * ByteNetwork(
            *(p + step * d for p, d in zip(float64_network, direction))
        ).probabilities(texts)
        return -np.log(np.where(targets, noisy_probs, 1 - noisy_probs)).mean()

    directional_derivative = sum(
        (grad * d).sum() for grad, d in zip(gradient, direction)
    )
    assert (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7 == pytest.approx(
        directional_derivative, rel=1e-3
    )


def test_detects_noise_at_any_position_in_long_text(network):
    clean_text = generate_text(0, 30_000)
    chunk_size = byte_network.CHUNK_SIZE
    noisy_texts = [
        f"{clean_text[:i]} #### {clean_text[i:]}"
        for i in (0, *range(9 * chunk_size - 6, 9 * chunk_size + 1), len(clean_text))
    ]
    clean_score, *noisy_scores = network.probabilities(
        pa.array([clean_text, *noisy_texts])
    )
    assert clean_score > 0.7 > max(noisy_scores)


def test_scores_edge_case_rows(spark, network):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (None, "one")]
    scored = score_quality(
        create_df(spark, rows, also=["score", "predicted"]), network
    ).collect()
    expected = network.probabilities(
        pa.array([text or "" for _, text in rows])
    ).tolist()
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(expected), abs=1e-6
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert_extra_columns_preserved(scored)
    untrained_model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert untrained_model.probabilities(pa.array(["any"])).tolist() == [0.5]
    assert score_quality(create_df(spark, []), untrained_model).collect() == []


def test_training_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_model, "fit_network", lambda texts, *_: texts.to_pylist()
    )
    docs_df = create_df(
        spark,
        [(n, f"text {n:03d}") for n in (*range(50), 9)]
        + [(None, "no id"), (50, "x" * 999)],
    )
    labels_df = create_df(
        spark,
        [
            (0, 0),
            (0, 1),
            (1, None),
            (2, 7),
            (None, 1),
            *((n, 1) for n in (*range(5, 51), 9)),
        ],
        LABEL_SCHEMA,
    )
    assert sorted(train_quality_model(docs_df, labels_df, sample_bytes=900)) == [
        b"text %03d" % n for n in range(5, 50)
    ]
    assert len(train_quality_model(docs_df, labels_df, sample_rows=7)) == 7
    assert len(train_quality_model(docs_df, labels_df, sample_bytes=30)) == 3


def test_held_out_accuracy(spark, labels):
    scored = queries.quality_scores(spark, get_sample_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    label_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in label_pairs
                    if true_label == label
                ]
            )
            >= min_recall
        )
