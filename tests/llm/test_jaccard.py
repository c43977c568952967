"""Test the Jaccard similarity join against a brute-force reference. The texts are synthetic."""

from itertools import combinations

import numpy as np

from bidwright.llm import queries, shingles, statements, tiling
from bidwright.llm.count_rtree import CountRTree, is_similar
from bidwright.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    split_lowercase_words,
    create_df,
    generate_text,
    get_sample_folder,
)


def shingle_set(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_jaccard_join(rows):
    """Return the shingle sets, the index pairs of similar rows, and the minimum ID in each row's connected component."""
    shingle_sets = [shingle_set(text) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in links:
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    return (
        shingle_sets,
        links,
        [
            min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
            for component in components
        ],
    )


def generate_edge_case_rows():
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400, 10**9).split()
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            base_text,
            base_text.upper(),
            base_text.replace(" ", " \n"),
            "ONE",
            "Ä b",
            "ä b",
            long_text,
            apply_random_edits(long_text, 1, 50),
        ],
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(40)),
        *(
            apply_random_edits(generate_text(4, 90), seed, 1 + seed % 2)
            for seed in range(20)
        ),
        # A chain in which only adjacent texts match, then pairs exactly at and just below the similarity threshold.
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 130, 10)),
        *(" ".join(chain_words[300 : 300 + size]) for size in (54, 44, 35)),
    ]
    null_and_duplicate_id_rows = [
        (None, base_text),
        (None, "alone"),
        (900, "twice"),
        (900, "twice"),
        (900, base_text),
    ]
    return [*zip(range(200, -200, -3), texts), *null_and_duplicate_id_rows]


def test_rtree_search_returns_pairs_satisfying_overlap_bound():
    rng = np.random.default_rng(0)
    centres = rng.poisson(20 * rng.random((12, 16)) ** 3)
    points = centres[rng.integers(12, size=700)] + rng.poisson(0.7, (700, 16))
    sizes = points.sum(axis=1) + rng.integers(5, size=700)
    overlap_bounds = np.minimum(points[:50, None], points).sum(axis=2)
    expected = set(
        zip(*np.nonzero(is_similar(overlap_bounds, sizes[:50, None], sizes, 80)))
    )
    assert 100 < len(expected) < 3500
    assert (
        set(zip(*CountRTree(points, sizes).search(points[:50], sizes[:50], 80)))
        == expected
    )


def test_matches_brute_force(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 16)
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 10_000)
    rows = generate_edge_case_rows()
    shingle_sets, links, component_ids = brute_force_jaccard_join(rows)
    join = JaccardJoin(
        create_df(spark, rows, also=["n_shingles", "component_id", "n_links"])
    )

    groups = join.groups().collect()
    expected = [
        (*row, len(doc_shingles), component_id)
        for row, doc_shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_shingles, row.component_id) for row in groups],
        expected,
    )
    assert_extra_columns_preserved(groups)

    representatives = join.representatives().collect()
    assert_same_rows(
        [row[:2] for row in representatives],
        {
            row
            for row, component_id in zip(rows, component_ids)
            if row[0] == component_id
        },
    )
    assert_extra_columns_preserved(representatives)

    degrees = np.bincount(np.ravel(links), minlength=len(rows)).tolist()
    link_counts = join.link_counts().select("doc_id", "text", "n_links").collect()
    assert_same_rows(
        link_counts, [(*row, degree) for row, degree in zip(rows, degrees)]
    )

    similarity_by_pair = {
        frozenset((rows[a][1], rows[b][1])): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in links
    }
    similarities = [
        (similarity,)
        for texts, similarity in similarity_by_pair.items()
        if len(texts) == 2
    ]
    assert_same_rows(join.pairs().select("similarity").collect(), similarities)


def test_connects_large_near_duplicate_cluster_without_enumerating_all_pairs(
    spark, monkeypatch
):
    link_counts, find_links = [], JaccardJoin._links

    def find_links_spy(*args):
        link_counts.append((links_df := find_links(*args)).count())
        return links_df

    monkeypatch.setattr(JaccardJoin, "_links", find_links_spy)
    rows = [
        (seed, apply_random_edits(generate_text(1, 200), seed, 1))
        for seed in range(1500)
    ]
    assert JaccardJoin(create_df(spark, rows)).groups().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(link_counts) < 3 * len(rows)


def test_empty_table(spark):
    join = JaccardJoin(create_df(spark, []))
    assert join.groups().collect() == join.representatives().collect() == []


def test_query_matches_reference_sql(spark):
    rows = queries.near_duplicate_groups(spark, get_sample_folder("sf0.01")).collect()
    assert any(row.component_id != row.doc_id for row in rows)
    assert_same_rows(
        rows, query(get_sample_folder("sf0.01"), statements.NEAR_DUPLICATE_GROUPS)
    )
