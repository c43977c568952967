"""Decoders that parse raw topic rows into typed rows, for both batch and streaming DataFrames.

Decoders never drop rows. Along with `msg_id`, `arrived` and the typed columns, they return a `verdict`: `ok`
or the first validation error. Rejected rows keep their raw text in `payload` and have null typed columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwright.functions.json import (
    members,
    parse_compact,
    parse_document,
    to_json_message,
)
from bidwright.functions.numbers import parse_int, parse_number
from bidwright.functions.times import parse_time
from bidwright.functions.vectors import is_vector
from bidwright.sources import schemas

OK = "ok"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that Catalyst cannot duplicate them in downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid rows without the `verdict` and `payload` columns."""
    return decoded.filter(F.col("verdict") == OK).drop("verdict", "payload")


def reject_where(decoded: DataFrame, condition: Column, verdict: str) -> DataFrame:
    """Reject valid rows that match a job-specific `condition`, marking them with `verdict`."""
    current_verdict = F.col("verdict")
    return decoded.withColumn(
        "verdict",
        F.when((current_verdict == OK) & condition, verdict).otherwise(current_verdict),
    )


def decode_messages(feed: DataFrame) -> DataFrame:
    """Decode text messages into `ts`, `uid`, `state` and `words`."""
    error_conditions = {"bad_user": _is_blank("userId"), "bad_words": F.isnull("tweet")}
    column_exprs = {"uid": "userId", "state": "state", "words": "array_compact(tweet)"}
    return _decode_json(feed, schemas.MESSAGE_SCHEMA, error_conditions, column_exprs)


def decode_bids(feed: DataFrame) -> DataFrame:
    """Decode advertiser bids into `ts`, `pid` and `bid_price`."""
    error_conditions = {
        "bad_product": _is_blank("productId"),
        "bad_price": F.isnull("bidPrice"),
    }
    return _decode_json(
        feed,
        schemas.BID_SCHEMA,
        error_conditions,
        {"pid": "productId", "bid_price": "bidPrice"},
    )


def decode_events(feed: DataFrame) -> DataFrame:
    """Decode ad opportunities into `ts`, `uid` and `candidates`, an array of (`pid`, `score`) structs."""
    non_null_scores = "filter(map_entries(score), entry -> entry.value IS NOT NULL)"
    column_exprs = {
        "uid": "uid",
        "candidates": f"cast({non_null_scores} AS array<struct<pid: string, score: double>>)",
    }
    return _decode_json(
        feed,
        schemas.EVENT_SCHEMA,
        {"bad_user": _is_blank("uid"), "bad_scores": F.isnull("score")},
        column_exprs,
    )


def decode_ticks(ticks: DataFrame) -> DataFrame:
    """Decode interest vectors from archive records or vectorizer messages into `ts`, `uid` and `vec`."""
    ticks = to_tick_schema(ticks)
    parsed = evaluate_once(ticks, ts=parse_time(F.col("tick")))
    json_payload = to_json_message(
        tick="tick", uid="uid", weight="weight", topic="topic"
    )
    payload = F.col("payload") if "payload" in ticks.columns else json_payload
    return _validate_rows(
        parsed,
        _get_tick_error_conditions(F.col("ts")),
        {"ts": "ts", "uid": "uid", "vec": "topic"},
        payload,
    )


def is_valid_tick() -> Column:
    """Return a predicate that is true for rows that `decode_ticks` would accept."""
    return (
        _build_verdict_column(_get_tick_error_conditions(parse_time(F.col("tick"))))
        == OK
    )


def to_tick_schema(feed: DataFrame) -> DataFrame:
    """Parse vectorizer JSON messages into the archive's columns. A feed without `payload` is returned unchanged."""
    if "payload" not in feed.columns:
        return feed
    parsed = evaluate_once(feed, message=F.from_json("payload", schemas.VECTOR_SCHEMA))
    tick_exprs = [
        "message.timestamp AS tick",
        "message.uid",
        "message.topicVec AS topic",
    ]
    return parsed.selectExpr("msg_id", "arrived", "payload", *tick_exprs)


def decode_quotes(feed: DataFrame) -> DataFrame:
    """Decode `source;time;price;volume` lines into `source`, `price` and `volume`."""
    split_lines = feed.withColumn("fields", F.split("line", ";", 5))
    parsed = split_lines.withColumns(
        {
            "price": parse_number(F.get("fields", 2)),
            "volume": parse_int(F.get("fields", 3)),
        }
    )
    error_conditions = {
        "short_line": F.get("fields", 3).isNull(),
        "bad_price": F.isnull("price"),
        "bad_volume": F.isnull("volume"),
    }
    return _validate_rows(
        parsed,
        error_conditions,
        {"source": "fields[0]", "price": "price", "volume": "volume"},
        F.col("line"),
    )


def decode_senders(tag_ticks: DataFrame) -> DataFrame:
    """Decode tag ticks into the sender's `uid`. Only a null uid is rejected; an empty string is valid."""
    payload = to_json_message(tick="tick", uid="uid", topic="topic")
    return _validate_rows(
        tag_ticks, {"bad_user": F.isnull("uid")}, {"uid": "uid"}, payload
    )


def explode_tags(tag_ticks: DataFrame) -> DataFrame:
    """Explode `topic` into one row per `tag` occurrence, dropping null and empty tags."""
    return (
        tag_ticks.withColumn("tag", F.explode("topic"))
        .filter(F.col("tag") != "")
        .drop("topic")
    )


def _decode_json(
    feed: DataFrame,
    schema: Mapping[str, str],
    error_conditions: Mapping[str, Column],
    column_exprs: Mapping[str, str],
) -> DataFrame:
    parsed = feed.withColumn("compact", parse_compact("payload", schema))
    parsed = parsed.withColumn(
        "document", F.when(F.isnull("compact"), parse_document("payload"))
    )
    parsed = evaluate_once(
        parsed, json=F.coalesce("compact", members("payload", "document", schema))
    )
    parsed = evaluate_once(
        parsed.select("*", "json.*"), ts=parse_time(F.col("timeStamp"))
    )
    common_conditions = {"not_json": F.isnull("json"), "bad_time": F.isnull("ts")}
    return _validate_rows(
        parsed,
        {**common_conditions, **error_conditions},
        {"ts": "ts", **column_exprs},
        F.col("payload"),
    )


def _get_tick_error_conditions(ts: Column) -> dict[str, Column]:
    return {
        "bad_time": ts.isNull(),
        "bad_user": _is_blank("uid"),
        "bad_vector": ~is_vector("topic"),
    }


def _is_blank(col_name: str) -> Column:
    return F.expr(f"{col_name} IS NULL OR {col_name} = ''")


def _build_verdict_column(error_conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(condition, error_code)
            for error_code, condition in error_conditions.items()
        ),
        F.lit(OK),
    )


def _validate_rows(
    df: DataFrame,
    error_conditions: Mapping[str, Column],
    column_exprs: Mapping[str, str],
    payload: Column,
) -> DataFrame:
    """Set `verdict` to the first matching error, or `ok`. `column_exprs` holds the SQL for a valid row's columns."""
    select_exprs = [
        f"if(verdict = '{OK}', {expr}, NULL) AS {name}"
        for name, expr in column_exprs.items()
    ]
    return (
        evaluate_once(df, verdict=_build_verdict_column(error_conditions))
        .withColumn("payload", F.when(F.col("verdict") != OK, payload))
        .selectExpr("msg_id", "arrived", "verdict", "payload", *select_exprs)
    )
