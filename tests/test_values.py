"""Tests for value parsing, UTC dates, tags and strict JSON decoding. The malformed inputs are synthetic."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.clock import epoch_day
from tickerlake.functions.tags import parse_landing_file_name, parse_tag
from tickerlake.functions.values import numeric, phone_number, real_date, whole_number
from tickerlake.functions.variants import json_string
from tickerlake.operators.decoding import decode_array, decode_object, is_json


def applied(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"input {data_type}")
    return dict(df.select("input", column_fn(F.col("input"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_numeric_accepts_only_finite_decimal_numbers(any_mode):
    expected = {"3e-06": 3e-06, "-1.5": -1.5, "+2": 2.0, ".5": 0.5, "007": 7.0}
    expected |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1,204.5",
            "1d",
            " 7",
            "7\n",
            "0x1p3",
            "\u0663",
        ]
    )
    assert applied(any_mode, numeric, expected) == expected


def test_whole_number_parses_without_precision_loss(any_mode):
    expected = {
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        "1.2e1": 12,
        "-3": -3,
    }
    expected |= dict.fromkeys(
        [None, "", "12.5", "9223372036854775808", "1e300", "1e-999999999", "true", " 1"]
    )
    assert applied(any_mode, whole_number, expected) == expected


def test_real_date_accepts_only_valid_iso_dates(any_mode):
    expected = {
        "2024-02-29": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date.min,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2023-02-29",
            "2024-2-03",
            "0000-01-01",
            "2024-02-03T00",
            "2024-02-03\n",
        ]
    )
    assert applied(any_mode, real_date, expected) == expected


def test_parses_phone_numbers(any_mode):
    expected = {"15550100.0": 15550100, "15550100": 15550100, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys([None, "", "+1-555", "1.5", "1.", "9" * 19])
    assert applied(any_mode, phone_number, expected) == expected


def test_epoch_days_are_utc(spark):
    expected = {
        1719791999: datetime.date(2024, 6, 30),
        1719792000: datetime.date(2024, 7, 1),
        0: datetime.date(1970, 1, 1),
        253402300799: datetime.date.max,
    } | dict.fromkeys([None, -1, 253402300800, 2**63 - 1])
    assert applied(spark, epoch_day, expected, "bigint") == expected


def test_parses_tags_and_file_names(spark):
    expected = {
        "price_1": ("price", 1),
        "basic_financial_" + "9" * 18: ("basic_financial", 10**18 - 1),
    }
    invalid = [
        "price",
        "price_0",
        "price_01",
        "PRICE_1",
        "../price_1",
        "price_1\n",
        "price_target_1",
        "news_" + "1" * 19,
    ]
    expected |= dict.fromkeys(invalid, (None, None))
    assert (
        applied(spark, lambda tag: F.struct(*parse_tag(tag).values()), expected)
        == expected
    )

    names = {f"message_{tag}.json": parts for tag, parts in expected.items()}
    names |= dict.fromkeys(
        ["message_price_1.json.bak", "message_price_1xjson"], (None, None)
    )
    assert (
        applied(
            spark, lambda name: F.struct(*parse_landing_file_name(name).values()), names
        )
        == names
    )


def test_json_string_round_trips_special_characters(spark):
    texts = ["", "[x]", "]", 'a"b\\', "line\nbreak", "\U0001f600"]
    assert all(
        json.loads(quoted) == text
        for text, quoted in applied(spark, json_string, texts).items()
    )


def test_json_parsing_requires_exactly_one_complete_value(spark):
    valid = ["null", "0", '""', "[]", ' {"a": [1, {}]}\r\n']
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a": 1',
        '{"a": 1}x',
        '{"a": 1}]',
        "{}{}",
        "{},{}",
        "1,",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '"\t"',
        "\ufeff{}",
        "tru",
        "[1]]",
        "[1],[2]",
        "[1",
        '["\\x"]',
    ]
    assert applied(spark, is_json, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    for decode, expected in [(decode_array, valid[3]), (decode_object, valid[4])]:
        assert decode(df, F.col("text"), "found").filter("found IS NOT NULL").select(
            "text"
        ).collect() == [(expected,)]


def test_duplicate_json_key_resolves_to_last_value(spark):
    df = spark.newSession().createDataFrame(
        [('{"a": 1, "z": 0, "a": {"b": 2, "b": 3}}',)], "text string"
    )
    assert (
        decode_object(df, F.col("text"), "found").select(F.to_json("found")).first()[0]
        == '{"a":{"b":3},"z":0}'
    )
