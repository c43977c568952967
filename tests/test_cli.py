"""Tests for the command-line interface."""

import pytest

from bidwright import cli
from bidwright.jobs import discover_jobs
from tests.compare import assert_matches_statement


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_report_is_written_to_parquet(spark, awkward, tmp_path):
    cli.main(
        ["user_top_products", "--data", awkward, "--out", str(tmp_path), "--k", "2"]
    )
    assert {
        row.place
        for row in spark.read.parquet(f"{tmp_path}/user_top_products/*").collect()
    } == {1, 2}


def test_stream_is_finalised_only_with_final_flag(spark, awkward, tmp_path):
    command = [
        "tick_summary_job",
        "--input",
        f"price_ticks={awkward}/price_ticks.parquet",
        "--out",
        str(tmp_path),
    ]
    cli.main(command)
    initial_count = spark.read.parquet(f"{tmp_path}/summaries/*").count()
    cli.main([*command, "--final"])
    summaries_df = spark.read.parquet(f"{tmp_path}/summaries/*")
    assert 0 < initial_count < summaries_df.count()
    assert_matches_statement(summaries_df, "tick_summary_job", awkward)


@pytest.mark.parametrize(
    "wrong",
    [[], ["--input", "price_ticks"], ["--data", "x", "--final", "--every", "1 second"]],
)
def test_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["tick_summary_job", "--out", "x", *wrong])
