"""Test the shared text and time column expressions. All test data is synthetic."""

import hashlib
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from doorward.functions import text, times
from doorward.sources.literals import create_literal_df
from tests.support import collect_records


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over the `value` column and return a dict mapping each input to its result."""
    result_df = create_literal_df(spark, zip(values), f"value {data_type}").select(
        "value", expression.alias("result")
    )
    return {row["value"]: row["result"] for row in collect_records(result_df)}


def test_email_format(spark):
    valid = [
        "a@b",
        "a..b@x.example",
        "o'k+1@x.example",
        "A@" + "l" * 63,
        "a@x-y.example",
        "a@" + "x." * 50_000 + "y",
    ]
    invalid = [
        "",
        "a",
        "a@",
        "a@-x.example",
        "a@x-",
        "a@x..example",
        "a@x.",
        "é@x.example",
        "a@" + "l" * 64,
        "a@b\n",
        " a@b",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert evaluate(spark, text.is_email("value"), expected) == expected


def test_length_limits_count_code_points_and_ignore_only_trailing_spaces(spark):
    expected = {
        None: False,
        "abc": False,
        "abc   ": False,
        "😀😀😀": False,
        " abc": True,
        "abc\t": True,
        "abcd": True,
    }
    assert evaluate(spark, text.too_long({"value": 3}), expected) == expected


def test_parses_leading_integers(spark):
    expected = dict.fromkeys([None, "", "x", "0", "-0", "٣", "- 3", "\u00a05"], 10)
    expected |= {
        "12x": 12,
        "-3": -3,
        " \v+7.9": 7,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert (
        evaluate(spark, text.parse_leading_integer("value", 10), expected) == expected
    )


def test_ascii_lower_changes_only_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower("value"), ["ÉCOLE İ"]) == {
        "ÉCOLE İ": "École İ"
    }


def test_time_arithmetic_ignores_session_timezone(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 0, 5)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    timestamps = [dst_gap_ts, pre_epoch_ts]

    def evaluate_on_timestamps(expression):
        return list(evaluate(spark, expression, timestamps, "timestamp_ntz").values())

    assert evaluate_on_timestamps(times.hour_start("value")) == [
        datetime(2023, 3, 12, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate_on_timestamps(times.time_slot("value", timedelta(days=1))) == [
        19_428,
        -1,
    ]
    assert (
        evaluate_on_timestamps(times.from_instant(times.to_instant(col("value"))))
        == timestamps
    )
    assert evaluate_on_timestamps(times.timestamp(dst_gap_ts)) == [dst_gap_ts] * 2


def test_timestamp_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="zone"):
        times.timestamp(datetime(2024, 1, 1, tzinfo=UTC))
