"""Test weighted source mixing. The texts are synthetic."""

from collections import Counter

import pytest

from bidwright.llm import queries
from bidwright.llm.mixing import mix_sources, plan_mix
from bidwright.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

ROWS = [
    *[(n, generate_text(n, 5 + n % 40), "hot") for n in range(300)],
    *[
        (n, generate_text(n, 5 + n % 30), ["B", "\uffee", "😀", None][n % 4])
        for n in range(300, 460)
    ],
    *[(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS, 500)],
    *[
        (600, "a b c", "tiny"),
        (601, None, "void"),
        (None, "no id", "hot"),
        *[(602, "the same row", "hot")] * 30,
    ],
]


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * budget_per_weight > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_mix(plan, rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.copies <= 3
            and abs(row.copies - target / max(source_sizes[source], 1)) < 1
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_meets_targets_and_matches_plan_regardless_of_order_and_partitioning(
    spark, many_tasks
):
    plan = plan_mix(
        create_df(spark, ROWS, DOCUMENT_SCHEMA, also=["copies", "target", "weight"]),
        (1, 2, 3),
    ).collect()
    assert_valid_mix(plan, ROWS)
    mixed = mix_sources(
        create_df(spark, ROWS[::-1], DOCUMENT_SCHEMA, partitions=5), (1, 2, 3)
    ).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert {row[:3] for row in mixed} <= set(ROWS)
    assert_extra_columns_preserved(mixed)


def test_weights_table_with_unreachable_budget_caps_at_max_epochs(spark):
    weight_rows = [("tiny", 1.0), (None, 2.0), ("hot", 0.0), ("absent", 9.0)]
    weights_df = create_small_df(spark, weight_rows, "source string, weight double")
    plan = plan_mix(
        create_df(spark, ROWS, DOCUMENT_SCHEMA), weights_df, max_epochs=2
    ).collect()
    assert {(row.source in ("tiny", None), row.copies) for row in plan} == {
        (True, 2),
        (False, 0),
    }


def test_empty_table(spark):
    assert mix_sources(create_df(spark, [], DOCUMENT_SCHEMA), (1,)).collect() == []


def test_query_returns_valid_mix_for_all_documents(spark):
    plan = queries.source_mix(spark, get_sample_folder()).collect()
    assert_valid_mix(
        plan,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in read_sample_rows("documents")
        ],
    )
    assert all(row.taken == row.size * row.copies for row in plan)
