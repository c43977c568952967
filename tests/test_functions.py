"""Tests for column expressions and decoders, using hand-computed cases and synthetic corrupted payloads."""

import json
import math
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from bidwright.functions.ids import format_product_id, parse_product_number
from bidwright.functions.numbers import parse_int, parse_number
from bidwright.functions.times import (
    batch_end,
    format_time,
    is_fresh,
    nearest_time,
    parse_time,
    utc_date,
    utc_hour,
)
from bidwright.functions.vectors import cosine
from bidwright.sources import decode, schemas
from tests.tables import at, make_bid_payload, make_event_payload, message, vec


def assert_maps(spark, column_type, expression, cases):
    """Assert that `expression`, evaluated on column `x`, maps each key in `cases` to its expected value."""
    df = spark.createDataFrame([(key,) for key in cases], f"x {column_type}")
    assert dict(df.select("x", expression).collect()) == cases


def test_timestamp_parsing(spark):
    valid = {
        "2024-02-29T21:00:01.400821": datetime(2024, 2, 29, 21, 0, 1, 400821),
        "2024-02-29 21:00:01.4": datetime(2024, 2, 29, 21, 0, 1, 400000),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2024-02-29T24:00:00",
        "2024-02-29T23:59:60",
        "0000-01-01T00:00:00",
        "2024-2-9T1:2:3",
    ]
    invalid += [
        "2024-02-29T21:00:01" + suffix
        for suffix in (".", ".1234567", "Z", "+01:00", "\n", " ")
    ] + ["2024-02-29", None]
    assert_maps(
        spark, "string", parse_time(F.col("x")), {**valid, **dict.fromkeys(invalid)}
    )


def test_nearest_time_rounds_half_up_across_midnight(spark):
    assert_maps(
        spark,
        "timestamp",
        nearest_time("x", 3600),
        {at(1799.999999): at(0), at(1800): at(3600)},
    )
    assert_maps(
        spark,
        "timestamp",
        nearest_time("x", 600),
        {at(299): at(0), at(300): at(600), at(3300): at(3600)},
    )
    assert_maps(spark, "timestamp", nearest_time("x", 1), {at(0.999): at(0)})


def test_batch_start_is_inclusive(spark):
    cases = {at(0): at(10), at(9.999999): at(10), at(10): at(20)}
    cases[datetime(1969, 12, 31, 23, 59, 55)] = datetime(1970, 1, 1)
    assert_maps(spark, "timestamp", batch_end("x"), cases)


def test_freshness_bounds_are_exclusive(spark):
    cases = {at(0): False, at(0.000001): True, at(0.999999): True, at(1): False}
    assert_maps(spark, "timestamp", is_fresh("x", F.lit(at(1))), cases)


def test_calendar_fields_are_utc(spark):
    fields = F.struct(utc_date("x"), utc_hour("x"), format_time("x"))
    cases = {
        at(3599): (date(2024, 2, 29), 23, "2024-02-29T23:59:59"),
        None: (None, None, None),
    }
    assert_maps(spark, "timestamp", fields, cases)


def test_number_parsing(spark):
    invalid = dict.fromkeys(
        [
            "nan",
            "Infinity",
            "1e999",
            ".5",
            "1.",
            " 1",
            "1\n",
            "1d",
            "0x1p3",
            "1,5",
            "١",
            "",
            None,
        ]
    )
    assert_maps(
        spark,
        "string",
        parse_number(F.col("x")),
        {"-1.5": -1.5, "+2": 2.0, "1.25E+1": 12.5, **invalid},
    )
    assert_maps(
        spark,
        "string",
        parse_int(F.col("x")),
        {"-2147483648": -(2**31), "+07": 7, "2147483648": None, **invalid},
    )


def test_product_number_parsing(spark):
    cases = {
        format_product_id(7): 7,
        "pid7": None,
        "PID00007": None,
        "pid00007\n": None,
        "pid000007": None,
    }
    assert_maps(spark, "string", parse_product_number(F.col("x")), cases)


def test_cosine_is_scale_invariant(spark):
    scales = [
        (1, 1),
        (1e200, 1e200),
        (1e-200, 1e-200),
        (1e-300, 4e307),
        (0, 1),
        (1e200, 0),
    ]
    pairs = [(vec(3 * a, -4 * a), vec(b)) for a, b in scales] + [(None, vec(1))]
    scores = (
        spark.createDataFrame(pairs, "a array<double>, b array<double>")
        .select(cosine("a", "b"))
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx([0.6] * 4 + [None] * 3)


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = [',"$end"', ',"$end"]', ',"$end",null', ",", "]", " "]
    rows = [
        (n, at(0), message(0, "u", []) + suffix) for n, suffix in enumerate(suffixes)
    ]
    decoded = decode.decode_messages(
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["tweet_feed"])
    ).collect()
    assert [row.verdict for row in decoded] == ["not_json"] * 5 + ["ok"]


def generate_corrupted_payloads(payloads, n):
    rng = Random(0)
    fragments = [
        *"{}[],:\"\\' \t.-0e",
        "null",
        "true",
        "NaN",
        "1e999",
        "\\u00e9",
        '""',
        "",
        "",
        "/**/",
    ]
    for _ in range(n):
        text = rng.choice(payloads)
        start = rng.choice([0, len(text), *range(text.index(",") - 1, len(text))])
        yield text[:start] + rng.choice(fragments) + text[
            start + rng.choice([0, 0, 1, 3]) :
        ]


def parse_payload_in_python(payload):
    try:
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        return {}
    valid_timestamps = (at(0).isoformat(), at(0).isoformat(" "))
    return (
        fields
        if isinstance(fields, dict) and fields.get("timeStamp") in valid_timestamps
        else {}
    )


def is_nonempty_string(value):
    return isinstance(value, str) and value != ""


def is_finite_number(value):
    return type(value) in (int, float) and math.isfinite(value)


def assert_decodes_like_python(spark, decoder, examples, columns, reference_decoder):
    payloads = list(generate_corrupted_payloads(examples, 4000))
    feed_df = spark.createDataFrame(
        [(n, at(0), text) for n, text in enumerate(payloads)],
        schemas.TABLE_SCHEMAS["tweet_feed"],
    )
    rows = decode.accepted(decoder(feed_df)).select("msg_id", *columns).collect()
    decoded = {payloads[n]: tuple(values) for n, *values in rows}
    expected = {
        payload: row
        for payload in payloads
        if (row := reference_decoder(parse_payload_in_python(payload)))
    }
    assert len(expected) > 50 and decoded == expected


def test_corrupted_messages(spark):
    def decode_in_python(fields):
        words = fields.get("tweet")
        state = fields.get("state")
        if (
            is_nonempty_string(fields.get("userId"))
            and type(words) is list
            and all(w is None or type(w) is str for w in words)
        ):
            return (
                fields["userId"],
                state if type(state) is str else None,
                [w for w in words if w is not None],
            )
        return None

    examples = [
        message(0, "u", ["a", "é\n"]),
        message(0, "7", ["1", None], None),
        message(0, "u", []),
    ]
    assert_decodes_like_python(
        spark,
        decode.decode_messages,
        examples,
        ["uid", "state", "words"],
        decode_in_python,
    )


def test_corrupted_bids(spark):
    def decode_in_python(fields):
        is_valid = is_nonempty_string(fields.get("productId")) and is_finite_number(
            fields.get("bidPrice")
        )
        return (fields["productId"], fields["bidPrice"]) if is_valid else None

    examples = [
        make_bid_payload(0, "p", 1.25),
        make_bid_payload(0, "p", -30),
        make_bid_payload(0, "p", "4"),
        make_bid_payload(0, "p", 0.1 + 0.2),
    ]
    assert_decodes_like_python(
        spark, decode.decode_bids, examples, ["pid", "bid_price"], decode_in_python
    )


def test_corrupted_events(spark):
    def decode_in_python(fields):
        scores = fields.get("score")
        has_valid_scores = type(scores) is dict and all(
            score is None or is_finite_number(score) for score in scores.values()
        )
        if is_nonempty_string(fields.get("uid")) and has_valid_scores:
            return fields["uid"], sorted(
                (pid, score) for pid, score in scores.items() if score is not None
            )
        return None

    examples = [
        make_event_payload(0, "u", {"b": 0.95, "aa": 1}),
        make_event_payload(0, "u", {"a": None, "bb": "1"}),
        make_event_payload(0, "u", {}),
    ]
    assert_decodes_like_python(
        spark,
        decode.decode_events,
        examples,
        ["uid", F.sort_array("candidates")],
        decode_in_python,
    )


def test_large_message_is_not_truncated(spark):
    words = ['wo"rd'] * 200_000 + ["x" * 1_000_000]
    feed_df = spark.createDataFrame(
        [(1, at(0), message(0, "u", words))], schemas.TABLE_SCHEMAS["tweet_feed"]
    )
    assert decode.decode_messages(feed_df).first().words == words
