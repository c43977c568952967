"""Test the helpers for word hashing, array packing, working tables, prefix sums and tiling."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidwright.llm import arrays, tiling
from bidwright.llm.frames import store, working_tables
from bidwright.llm.prefix_sums import with_prefix_sums
from bidwright.llm.words import Words
from bidwright.storage import files
from tests.llm.corpus import assert_extra_columns_preserved, create_df, split_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aA\x00é \n\x0b\x1c\xa0", max_size=40), min_size=2, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 4))
def test_hashes_match_iff_ngrams_are_equal(texts, n):
    words = Words(pa.array(texts, pa.string())[1:])
    tokenized = [split_words(text) for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, tokenized))
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in tokenized
        for start in range(len(tokens))
    ]
    hashes = words.ngram_hashes(n).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_packing_is_lossless(numbers):
    values = np.array(sorted(numbers), np.uint64)
    assert (
        arrays.unpack(arrays.pack(values)).view(np.uint64).tolist() == values.tolist()
    )
    assert (
        arrays.unpack_ascending(arrays.pack_ascending(values)).view(np.uint64).tolist()
        == values.tolist()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2 * arrays.MIN_PACKED_LENGTH), max_size=8),
    st.integers(1, 64),
)
def test_short_and_long_segments_round_trip(lengths, bits):
    offsets = arrays.lengths_to_offsets(lengths)
    values = np.sort(
        np.random.default_rng(0).integers(0, 2**bits, offsets[-1], np.uint64)
    )
    for pack, unpack in [
        (arrays.pack, arrays.unpack),
        (arrays.pack_ascending, arrays.unpack_ascending),
    ]:
        restored, restored_offsets = arrays.unpack_segments(
            arrays.pack_segments(values, offsets, pack), unpack
        )
        assert (
            restored.view(np.uint64).tolist() == values.tolist()
            and restored_offsets.tolist() == offsets.tolist()
        )


def test_single_integer_segment_packs_to_eight_bytes():
    rows = arrays.pack_segments(
        arrays.mix64(np.arange(100, dtype=np.uint64)), np.arange(101)
    )
    assert set(map(len, rows.to_pylist())) == {8}


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    rebatched = list(arrays.rebatch_by_group(batches, "key"))
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatched
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]


def test_retained_table_is_deleted_when_outer_context_exits(spark):
    with working_tables(spark):
        with working_tables(spark) as retain:
            [temp_path], [retained_path] = (
                save(spark.range(0, 3, 1, 1)).inputFiles() for save in (store, retain)
            )
        assert files.exists(spark, retained_path) and not files.exists(spark, temp_path)
    assert not files.exists(spark, retained_path)


def test_prefix_sums_across_range_partitions_with_skew_and_ties(spark, many_tasks):
    rows = [
        (
            None if n % 7 == 0 else "hot" if n % 7 > 2 else f"g{n % 50}",
            n // 40,
            n // 40 + 1,
        )
        for n in range(600)
    ]
    df = create_df(spark, rows, "name string, place long, amount long")
    result = with_prefix_sums(
        df, {"before": F.col("amount")}, [F.col("place")], F.col("name")
    ).collect()
    assert_extra_columns_preserved(result)
    for name in {row[0] for row in rows}:
        amounts = sorted(amount for group_key, _, amount in rows if group_key == name)
        expected = list(zip(amounts, accumulate(amounts, initial=0)))
        assert (
            sorted((row.amount, row.before) for row in result if row.name == name)
            == expected
        )


def test_tiling_compares_each_probe_member_pair_once_in_bounded_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(tiling, "TILE_ROWS", 10)
    rows = [(0 if n < 150 else n % 9, n, n % 4 == 0) for n in range(200)]
    entries_df = create_df(spark, rows, "cell long, id long, is_probe boolean").select(
        "cell", "id", "is_probe"
    )

    def generate_pairs(batch, tiles):
        ids = batch["id"].to_pylist()
        for members, probes in tiles:
            tile_pairs = [
                {"a": a, "b": b, "n": len(ids[members])}
                for a in ids[probes]
                for b in ids[members]
            ]
            yield pa.RecordBatch.from_pylist(tile_pairs)

    pairs = (
        tiling.Tiling(entries_df)
        .compare(entries_df, "id", generate_pairs, "a long, b long, n long")
        .collect()
    )
    expected = [
        (a, b)
        for cell_a, a, is_probe_a in rows
        for cell_b, b, is_probe_b in rows
        if cell_a == cell_b and is_probe_a and not is_probe_b
    ]
    assert Counter((row.a, row.b) for row in pairs) == Counter(expected)
    assert max(row.n for row in pairs) < 25
