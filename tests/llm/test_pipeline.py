"""Test the corpus pipeline stages on sample documents with injected synthetic cases."""

import runpy
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bidwright.llm import cli
from bidwright.llm.frames import store
from bidwright.llm.queries import default_tokenizer, read_table
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_sample_folder,
    read_sample_rows,
    split_words,
    write_arrow_tables,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    labels, docs = read_sample_rows("labels"), read_sample_rows("documents")
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    original = next(
        doc
        for doc in docs
        if doc["doc_id"] in high_quality_ids and len(split_words(doc["text"])) > 300
    )
    words = split_words(original["text"])
    unique_suffix = " ".join(reversed(words[100:]))
    injected_texts = {
        1000: original["text"],
        1001: original["text"] + " more",
        1002: f"{' '.join(words[:60])}\n{unique_suffix}",
        1003: " ".join(f"{word}{'#$%&*'[i % 5] * 3}" for i, word in enumerate(words)),
        **dict(enumerate(EDGE_CASE_TEXTS, 2000)),
        None: "No id.",
    }
    docs += [
        original,
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    folder = write_arrow_tables(
        tmp_path,
        documents=pa.Table.from_pylist(docs),
        labels=pa.Table.from_pylist(labels),
    )

    df = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        df = store(
            stage(
                spark,
                df.withColumns(
                    {name: F.lit(0) for name in [*COLLIDING_COLUMNS, "ids"]}
                ),
                folder,
            )
        )
        stage_outputs.append(df.collect())
    filtered, doc_deduped, passage_deduped, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} & {1000, 1001, 1002, 1003} == {
        1000,
        1001,
        1002,
    }
    assert len(high_quality_ids - {row.doc_id for row in filtered}) <= 1
    id_counts = Counter(row.doc_id for row in doc_deduped)
    assert [
        id_counts[doc_id] for doc_id in (original["doc_id"], 1000, 1001, 1002, 2000)
    ] == [1, 0, 0, 1, 1]
    assert [
        (row.text, row.n_chars) for row in passage_deduped if row.doc_id == 1002
    ] == [(unique_suffix, len(unique_suffix))]
    assert set(mixed) < set(passage_deduped) and 1 < max(Counter(mixed).values()) <= 3
    hf_tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter(
        (row.doc_id, *hf_tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_empty_tables(spark, tmp_path):
    empty_tables = {
        name: pq.read_table(f"{get_sample_folder()}/{name}.parquet")[:0]
        for name in ("documents", "labels")
    }
    result_df = corpus_pipeline.run(spark, write_arrow_tables(tmp_path, **empty_tables))
    assert (
        result_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and result_df.collect() == []
    )


def test_cli_runs_query(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    argv = [
        "llm",
        "quality_rule_verdicts",
        "--data",
        get_sample_folder(),
        "--out",
        f"{tmp_path}/v",
    ]
    monkeypatch.setattr(sys, "argv", argv)
    runpy.run_module("bidwright.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/v").count() == len(
        read_sample_rows("documents")
    )
