"""Tests for stored tables, model files, the archive, Kafka records and scratch space."""

import gzip
import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidwright.plans import trends
from bidwright.plans.accounting import (
    accounting_job,
    incremental_accounting_merge,
    ledger_price_audit,
)
from bidwright.plans.feeds import archive_hour_scan, tweet_decode
from bidwright.plans.model_files import load_product_models, load_word_model
from bidwright.plans.profiles import profile_upsert
from bidwright.plans.serving import (
    product_score_series,
    product_state_map,
    revenue_series,
)
from bidwright.plans.texts import ad_text_vectors
from bidwright.plans.trends import regional_history_job
from bidwright.session import settings, create_small_df
from bidwright.sources import archive, schemas, topics
from bidwright.sources.inputs import Inputs, resolve_locations
from bidwright.sources.models import CSV_CATALOGUE
from bidwright.storage import files
from bidwright.storage.scratch import materialize, scratch_scope
from bidwright.storage.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    TimeSortedTable,
)
from bidwright.streaming.export import archive_topic_job
from tests.compare import assert_matches_statement, assert_same_rows, query
from tests.tables import at, line, vec

SCHEMA = "key string, n bigint"


def test_append_is_idempotent_per_part_number(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for part_number, key in [(-5, "a"), (7, "b"), (7, "again")]:
        table.append(create_small_df(spark, [(key, part_number)], SCHEMA), part_number)
    assert_same_rows(table.read().collect(), [("a", -5), ("b", 7)])
    assert_same_rows(table.read_after(-5).collect(), [("b", 7)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_small_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, 1, 8).selectExpr("'b' AS key", "id div (id - 7) AS n")
        )
    assert_same_rows(table.read().collect(), [("a", 1)])


def test_only_expired_snapshots_from_current_run_are_removed(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        create_small_df(spark, [("earlier run", 0)], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)

    def replace_and_list_versions():
        table.replace(create_small_df(spark, [("a", 1)], SCHEMA))
        return sorted(int(path.name[1:13]) for path in tmp_path.glob("v*"))

    assert replace_and_list_versions() == [0, 1]
    assert replace_and_list_versions() == [0, 1, 2]
    table.GRACE_SECONDS = 0
    assert replace_and_list_versions() == [0, 3]


def test_upsert_replaces_all_rows_for_key(spark, tmp_path, either_size):
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), []
    for rows in (
        [("a", 1), ("a", 2), (None, 3)],
        [("a", 4)],
        [("a", 5), ("a", 6), ("b", 7)],
        [(None, 8)],
        [(None, 9)],
    ):
        table.upsert(create_small_df(spark, rows, SCHEMA))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read().collect(), expected)


def test_merge_is_idempotent_per_version(spark, tmp_path, either_size):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version, key in [
        (0, None),
        (1, "a"),
        (1, "a"),
        (2, None),
        (0, "late"),
        (5, "a"),
        (6, "a"),
    ]:
        updates = create_small_df(spark, [(key, 1)], SCHEMA)
        table.merge(
            updates, lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), version
        )
    assert_same_rows(table.read().collect(), [(None, 2), ("a", 3)])


def test_upsert_with_null_timestamp_deletes_key(spark, tmp_path, either_size):
    table, expected = (
        TimeSortedTable(
            spark, str(tmp_path), "key string, ts timestamp", ["key"], by="ts"
        ),
        {},
    )
    for rows in (
        {"a": 1, "b": 2, "c": None},
        {"a": None},
        {"a": 3, "b": None},
        {"a": None, "c": 4},
        {"b": 5},
    ):
        table.upsert(
            create_small_df(spark, list(rows.items()), SCHEMA).withColumn(
                "ts", F.timestamp_seconds("n")
            )
        )
        expected = {key: second for key, second in (expected | rows).items() if second}
        assert_same_rows(
            table.read().select("key", F.unix_seconds("ts")).collect(),
            list(expected.items()),
        )


def test_timestamp_filter_pushdown_skips_old_rows(spark, tmp_path):
    table = TimeSortedTable(
        spark, str(tmp_path), "id long, ts timestamp", ["id"], by="ts"
    )
    table.replace(
        spark.range(0, 200_000, 1, 1).withColumn(
            "ts", F.timestamp_seconds(F.col("id") * 7919 % 200_000)
        )
    )
    recent = table.read().filter(F.col("ts") >= F.timestamp_seconds(F.lit(199_990)))
    assert len(recent.collect()) == 10
    scan = recent._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_scratch_scope_deletes_files_unless_keep_is_set(spark):
    with scratch_scope(spark):
        [temp_file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        with scratch_scope(spark, keep=True):
            [retained_file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert files.exists(spark, retained_file) and not files.exists(spark, temp_file)


def test_scratch_space_uses_session_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert (configured_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in path


def test_models_load_from_text_and_csv_files(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "\n".join(["2 10", *(line(f"w{n % 2}", vec(n)) for n in range(400))])
    )
    (tmp_path / "products.txt").write_text(
        "\n".join(line("p", vec(n)) for n in range(400))
    )
    (tmp_path / "products.csv").write_text(line("p,unused", vec(0, 5), ","))
    inputs = Inputs(
        spark,
        {
            "word_model": f"{tmp_path}/words.txt",
            "product_model": f"{tmp_path}/products.*",
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert dict(inputs.vocabulary().collect()) == {"w0": vec(0), "w1": vec(1)}
        assert dict(inputs.products().collect()) == {"p": vec(399)}
    assert dict(inputs.products(CSV_CATALOGUE).collect()) == {"p": vec(0, 5)}


def test_written_product_file_loads_as_a_catalogue(spark, awkward, tmp_path):
    product_vectors = ad_text_vectors(spark, awkward, str(tmp_path)).filter(
        ~F.col("pid").contains(" ")
    )
    reloaded = Inputs(
        spark, {"product_model": f"{tmp_path}/product_file/*/*.txt"}
    ).products()
    assert dict(reloaded.collect()) == dict(
        product_vectors.select("pid", "vec").collect()
    )


def test_kafka_records_deserialize_to_feed_rows(spark):
    value = json.dumps({"tick": "t", "uid": "u", "topic": ["art"]})
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records = create_small_df(
        spark, [(value.encode(), 2, 1, at(5)), (None, 0, 2, at(6))], schema
    )
    bids = topics.from_kafka(records, schemas.TABLE_SCHEMAS["bid_feed"])
    assert bids.collect() == [(65538, at(5), value), (131072, at(6), None)]
    assert topics.from_kafka(records, schemas.TABLE_SCHEMAS["tag_ticks"]).collect() == [
        (65538, at(5), "t", "u", ["art"]),
        (131072, at(6), None, None, None),
    ]
    assert topics.parse_kafka_location("kafka://a:1,b:2/bids") == (
        {"kafka.bootstrap.servers": "a:1,b:2"},
        "bids",
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        topics.parse_kafka_location("kafka://a:1")


def test_published_messages_serialize_to_kafka_records(spark, tmp_path):
    topic = topics.StoredTopic(spark, str(tmp_path))
    df = create_small_df(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA)
    records = topics.to_kafka(
        topic.publish(df, 0, F.col("key"), F.timestamp_seconds("n"))
    ).collect()
    assert sorted(record.value for record in records) == ["a", "a", "b"]
    assert len(set(records)) == len({record.key for record in records}) == 2


def test_read_hour_scans_only_requested_partition(spark, awkward, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_archive(Inputs(spark, awkward).table("vector_ticks"), path)
    input_files = archive.read_hour(spark, path, at(0)).inputFiles()
    assert input_files and all(
        "/year=2024/month=02/day=29/hour=23/" in name for name in input_files
    )
    with gzip.open(input_files[0].removeprefix("file://"), "rt") as lines:
        assert set(json.loads(next(lines))) <= {"tick", "uid", "weight", "topic"}
    assert archive.read_hour(spark, path, at(-86_400)).isEmpty()


def test_batch_jobs_read_streamed_archive(spark, awkward, tmp_path):
    archive_topic_job(spark, awkward, str(tmp_path))
    assert_matches_statement(
        archive_topic_job(spark, awkward, str(tmp_path)), "archive_topic_job", awkward
    )
    locations = {
        **resolve_locations(awkward),
        "vector_archive": f"{tmp_path}/archive/vector_ticks",
    }
    del locations["vector_ticks"]
    assert_matches_statement(
        archive_hour_scan(spark, locations), "archive_hour_scan", awkward
    )
    assert_matches_statement(
        regional_history_job(spark, locations), "regional_history_job", awkward
    )


def test_history_and_quarantine_share_one_archive_scan(
    spark, awkward, tmp_path, monkeypatch
):
    input_files, store = [], trends.store

    def spy_store(df, path):
        input_files.extend(df.inputFiles())
        return store(df, path)

    monkeypatch.setattr(trends, "store", spy_store)
    regional_history_job(spark, awkward, str(tmp_path))
    assert input_files and not [name for name in input_files if name.endswith(".gz")]
    n_invalid = query(
        awkward,
        "SELECT count(*) FROM vector_ticks ANTI JOIN valid_ticks USING (msg_id)",
    )
    assert [(spark.read.parquet(f"{tmp_path}/quarantine/*").count(),)] == n_invalid


def test_accounting_job_is_idempotent(spark, awkward, tmp_path):
    accounting_job(spark, awkward, str(tmp_path))
    assert_matches_statement(
        accounting_job(spark, awkward, str(tmp_path)), "accounting_job", awkward
    )
    assert spark.read.parquet(str(max(tmp_path.glob("revenuemap/v*")))).columns == [
        "state",
        "cnt",
        "cost",
    ]


def test_daily_merge_resumes_from_last_run(spark, awkward, tmp_path):
    partial = incremental_accounting_merge(
        spark, awkward, str(tmp_path), through=date(2024, 2, 28)
    )
    assert partial.agg(F.max("last_run")).first()[0] == date(2024, 2, 28)
    for _ in range(2):
        history = incremental_accounting_merge(spark, awkward, str(tmp_path))
        assert_matches_statement(history, "incremental_accounting_merge", awkward)


def test_merged_profiles_load_as_input(spark, awkward, tmp_path):
    merged = (
        profile_upsert(spark, awkward, str(tmp_path)).select("uid", "state").collect()
    )
    assert_same_rows(
        profile_upsert(spark, awkward, str(tmp_path)).collect(),
        [(*row, "kept") for row in merged],
    )
    assert_same_rows(
        Inputs(spark, {"user_profiles": f"{tmp_path}/user_profiles"})
        .profiles()
        .collect(),
        merged,
    )


def test_batch_jobs_quarantine_invalid_rows(spark, awkward, tmp_path):
    tweet_decode(spark, awkward, str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/messages/*/status=quarantine").select(
        "verdict", "payload"
    )
    sql = "SELECT verdict, payload FROM decoded_messages JOIN tweet_feed USING (msg_id) WHERE verdict <> 'ok'"
    assert_same_rows(quarantined.collect(), query(awkward, sql))

    n_valid = (
        load_word_model(spark, awkward, str(tmp_path)).agg(F.sum("n_lines")).first()[0]
    )
    lines = [
        row.line for row in spark.read.parquet(f"{tmp_path}/quarantine/*").collect()
    ]
    assert "15 10" not in lines and [(n_valid + len(lines) + 1,)] == query(
        awkward, "SELECT count(*) FROM word_model"
    )

    audit = ledger_price_audit(spark, awkward, str(tmp_path)).filter(
        "verdict != 'current'"
    )
    review_counts = (
        spark.read.parquet(f"{tmp_path}/review/*").groupBy("pid", "verdict").count()
    )
    assert_same_rows(
        review_counts.collect(), audit.select("pid", "verdict", "cnt").collect()
    )


def test_chart_points_are_written_as_json_in_time_order(spark, awkward, tmp_path):
    series = sorted(revenue_series(spark, awkward, str(tmp_path)).collect())
    text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("revenue_points/*/*.json"))
    )
    assert [json.loads(point) for point in text.splitlines()] == [
        {"time": t, "revenue": r} for t, r in series
    ]


def test_product_map_and_score_points_match_job_results(spark, awkward, tmp_path):
    def read_points(name):
        return [
            json.loads(text)
            for path in sorted(tmp_path.glob(f"{name}/*/*.json"))
            for text in path.open()
        ]

    counts = (
        product_state_map(spark, awkward, str(tmp_path), product_no=1)
        .filter("product_no = 1")
        .collect()
    )
    assert counts
    assert_same_rows(
        [(p["code"], p["value"]) for p in read_points("map_points")],
        [row[1:] for row in counts],
    )
    series = sorted(product_score_series(spark, awkward, str(tmp_path)).collect())
    assert series and read_points("score_points") == [
        {"time": time, "score": score} for _, time, score in series
    ]


def test_typed_models_load_as_inputs(spark, awkward, tmp_path):
    for _ in range(2):
        load_word_model(spark, awkward, str(tmp_path))
    load_product_models(spark, awkward, str(tmp_path))
    typed_inputs = Inputs(
        spark,
        {
            "word_model": f"{tmp_path}/vocabulary",
            "product_model": f"{tmp_path}/catalogues",
        },
    )
    for read in (
        Inputs.vocabulary,
        Inputs.products,
        lambda inputs: inputs.products(CSV_CATALOGUE),
    ):
        assert (
            dict(read(typed_inputs).collect())
            == dict(read(Inputs(spark, awkward)).collect())
            != {}
        )


def test_table_missing_required_columns_is_rejected(spark, awkward, tmp_path):
    invalid_inputs = Inputs(spark, {"tweet_feed": f"{awkward}/price_ticks.parquet"})
    for read in (invalid_inputs.table, invalid_inputs.stream):
        with pytest.raises(ValueError, match="lacks the columns payload"):
            read("tweet_feed")
    create_small_df(spark, [("u", "qa")], "uid string, state string").write.parquet(
        f"{tmp_path}/p", partitionBy="state"
    )
    assert Inputs(spark, {"user_profiles": f"{tmp_path}/p"}).profiles().collect() == [
        ("u", "qa")
    ]
