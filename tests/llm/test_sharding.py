"""Test minimax sharding against a dynamic programming reference."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidwright.llm import queries, sharding
from bidwright.llm.sharding import assign_shards, minimax_cuts, write_shards
from bidwright.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df,
    read_sample_rows,
    write_arrow_tables,
)

ROW_SCHEMA = "id long, name string, weight long"


def compute_optimal_max_shard_size(sizes, n_shards):
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    minimax_sizes = prefix_sums
    for _ in range(n_shards - 1):
        minimax_sizes = np.maximum(
            minimax_sizes[:, None], prefix_sums - prefix_sums[:, None]
        ).min(axis=0)
    return minimax_sizes[-1]


def shard(spark, rows, n_shards):
    df = create_df(spark, rows, ROW_SCHEMA, also=["shard", "slot"])
    return assign_shards(df, n_shards, F.col("weight"), F.col("name"), [F.col("id")])


@pytest.mark.parametrize(
    "n_groups, n_shards, giant, page",
    [(1500, 12, 0, 64), (300, 7, 10**6, 16), (5, 9, 0, 1024)],
)
def test_boundaries_are_optimal_and_use_all_shards(
    spark, monkeypatch, n_groups, n_shards, giant, page
):
    monkeypatch.setattr(sharding, "PAGE_OFFSETS", page)
    sizes = np.ceil(np.random.default_rng(n_groups).lognormal(4, 1.3, n_groups)).astype(
        int
    )
    sizes[n_groups // 3] += giant
    offsets = (np.cumsum(sizes) - sizes).tolist()
    boundaries = minimax_cuts(
        create_small_df(
            spark, list(zip(offsets, sizes.tolist())), "offset long, size long"
        ),
        n_shards,
    )
    shard_sizes = np.diff([0, *boundaries, sizes.sum()])
    assert (
        set(boundaries) <= set(offsets)
        and shard_sizes.min() > 0
        and len(shard_sizes) == min(n_shards, n_groups)
    )
    assert shard_sizes.max() == compute_optimal_max_shard_size(sizes, n_shards)


def test_groups_are_not_split_and_slots_follow_sort_order(spark, many_tasks, tmp_path):
    rows = [(n, "hot" if n % 3 == 0 else f"g{n % 100:02d}", n % 17) for n in range(400)]
    rows += [(None, None, None), (1, None, 30), (2, "zero", -5), *[(3, "twice", 9)] * 2]
    sharded_df = shard(spark, rows, 5)
    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in result] == sorted(
        rows, key=lambda row: (row[1] or "", -1 if row[0] is None else row[0])
    )
    assert len({(row.name, row.shard) for row in result}) == len(
        {row.name for row in result}
    )
    counts = Counter(row.shard for row in result)
    assert [(row.shard, row.slot) for row in result] == [
        (n, slot) for n in range(5) for slot in range(counts[n])
    ]
    assert_extra_columns_preserved(result)

    write_shards(sharded_df.select("id", "shard", "slot"), str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(5)
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a", 0), (2, "b", None)], [(0, 0), (0, 1)])]
)
def test_empty_table_or_zero_total_weight(spark, rows, expected):
    assert sorted(shard(spark, rows, 3).select("shard", "slot").collect()) == expected


def test_query_produces_forty_balanced_shards(spark, tmp_path):
    texts = [
        row["text"] for row in read_sample_rows("documents", "sf0.01")
    ] + 2 * EDGE_CASE_TEXTS[:5]
    folder = write_arrow_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    result = sorted(queries.balanced_shards(spark, folder).collect())
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in result] == [
        (len(text) + 16, zlib.crc32(text), "bytes") for text in encoded
    ]
    assert len({(text, row.shard) for text, row in zip(encoded, result)}) == len(
        set(encoded)
    )
    shard_sizes = np.bincount(
        [row.shard for row in result], [row.size for row in result]
    )
    assert (
        len(shard_sizes) == 40
        and abs(shard_sizes - shard_sizes.mean()).max() < 0.3 * shard_sizes.mean()
    )
