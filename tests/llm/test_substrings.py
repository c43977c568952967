"""Test substring deduplication against a brute-force reference. The texts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidwright.llm import queries, statements, substrings
from bidwright.llm.relative_lz import ReferenceBlock
from bidwright.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    create_df,
    generate_text,
    get_sample_folder,
    split_words,
)

PASSAGE_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"c"]), min_size=4, max_size=14
)


def brute_force_substring_dedup(rows, n):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - n + 1):
            if (ngram := tuple(words[start : start + n])) in seen_ngrams:
                removed_positions.update(range(start, start + n))
            seen_ngrams.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped_text,
            len(words),
            len(removed_positions),
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(PASSAGE_STRATEGY, max_size=5), PASSAGE_STRATEGY, st.integers(1, 4))
def test_duplicate_spans_cover_exactly_the_ngrams_in_reference(
    reference_passages, words, n
):
    block = ReferenceBlock()
    for passage in reference_passages:
        block.add(b" ".join(passage))
    reference_ngrams = {
        tuple(passage[i : i + n])
        for passage in reference_passages
        for i in range(len(passage) - n + 1)
    }
    expected = {
        i + offset
        for i in range(len(words))
        if tuple(words[i : i + n]) in reference_ngrams
        for offset in range(n)
    }
    spans = block.duplicate_spans(b" ".join(words), len(words), n)
    assert {position for span in spans for position in range(*span)} == expected


def test_finds_duplicate_spanning_greedy_factor_boundary():
    block = ReferenceBlock()
    block.add(b"a b")
    block.add(b"b c d")
    assert list(block.factors(b"a b c d".split())) == [(0, 2), (2, 4)]
    assert block.duplicate_spans(b"a b c d", 4, 3) == [(1, 4)]


@pytest.mark.parametrize("n, block_passages", [(20, 1024), (20, 2), (6, 5)])
def test_matches_brute_force(spark, many_tasks, monkeypatch, n, block_passages):
    monkeypatch.setattr(substrings, "BLOCK_PASSAGES", block_passages)
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            base_text,
            base_text.replace(" ", "\n\t"),
            base_text.upper(),
            long_text,
            f"{generate_text(3, 50)} {long_text[-400:]}",
        ],
        *(apply_random_edits(base_text, seed, 3) for seed in range(15)),
        *(
            f"{generate_text(10 + size, 9)} {generate_text(4, size)} {generate_text(50 + size, 9)}"
            for size in range(17, 24)
        ),
        *(generate_text(seed, 900, vocabulary=2) for seed in range(100, 110)),
    ]
    rows = [
        *zip(range(50, -50, -1), texts),
        (None, base_text),
        (-99, generate_text(5, 40)),
        (-99, generate_text(5, 40)),
    ]
    result = remove_repeated_passages(
        create_df(spark, rows, also=["spans", "n_words"]), n, keep_layout=False
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_words, row.n_removed) for row in result],
        brute_force_substring_dedup(rows, n),
    )
    assert_extra_columns_preserved(result)


def test_preserves_whitespace_and_breaks_ties_between_duplicate_ids(spark):
    rows = [
        (1, " a  b\nc \n"),
        (2, "x\ty\na b c  z\n"),
        (3, "q a b c"),
        (4, "k l m n"),
        (4, "j k l m"),
    ]
    result = sorted(
        remove_repeated_passages(create_df(spark, rows), 3).collect(),
        key=lambda row: (row.doc_id, row.n_removed),
    )
    assert [(row.text, row.spans) for row in result[:3]] == [
        (rows[0][1], []),
        ("x\ty\nz\n", [(2, 5)]),
        ("q ", [(1, 4)]),
    ]
    assert [row.n_removed for row in result[3:]] == [0, 3]


def test_empty_table(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    rows = queries.repeated_passages(spark, get_sample_folder()).collect()
    assert any(row.n_removed for row in rows)
    assert_same_rows(rows, query(get_sample_folder(), statements.REPEATED_PASSAGES))
