"""Tests for parsing numbers, timestamps and column names. The malformed inputs are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col

from tagstream.functions.clock import next_batch_time
from tagstream.functions.names import column_name, to_column_name
from tagstream.functions.parsing import to_device_time, to_number
from tests.compare import collect_rows


def evaluate_expression(spark, expression, inputs) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(collect_rows(df.select("text", expression)))


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        " -7 ": -7.0,
        "+1.25E+02": 125.0,
        "5.": 5.0,
        ".5": 0.5,
        "1e-999": 0.0,
    }
    invalid = [None, "", " ", ".", "-", "NaN", "inf", "1e999"]
    invalid += ["12,5", "1 2", "1f", "0x1p3", "7\n", "٣"]
    parsed = evaluate_expression(spark, to_number("text"), [*valid, *invalid])
    assert parsed == valid | dict.fromkeys(invalid)


def test_to_number_normalizes_negative_zero(spark):
    assert str(evaluate_expression(spark, to_number("text"), ["-0.0"])["-0.0"]) == "0.0"


def test_to_device_time_requires_valid_date_without_extra_characters(spark):
    valid = {
        "04/13/2017 05:55:00": datetime(2017, 4, 13, 5, 55),
        "4/13/2017 5:55:0": datetime(2017, 4, 13, 5, 55),
        "2/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "n/a",
        "2017-04-13T05:55:00",
        "13/4/2017 5:55:00",
        "2/29/2023 0:00:00",
    ]
    invalid += [
        "4/13/17 5:55:00",
        "4/13/2017 24:00:00",
        "4/13/2017 5:55:00\n",
        "1/1/0000 0:00:00",
    ]
    parsed = evaluate_expression(spark, to_device_time("text"), [*valid, *invalid])
    assert parsed == valid | dict.fromkeys(invalid)


def test_next_batch_time_rounds_up_to_whole_minute(spark):
    expected = {
        "2025-01-01 02:30:00": datetime(2025, 1, 1, 2, 30),
        "2025-01-01 02:30:00.000001": datetime(2025, 1, 1, 2, 31),
        "1969-12-31 23:58:30": datetime(1969, 12, 31, 23, 59),
    }
    assert (
        evaluate_expression(
            spark, next_batch_time(col("text").cast("timestamp")), expected
        )
        == expected
    )


def test_column_names_change_only_dots_and_ascii_case(spark):
    expected = {"U1.AI101.PV": "u1_ai101_pv", "ÄB. c": "Äb_ c"}
    assert evaluate_expression(
        spark, to_column_name("text"), [*expected, None]
    ) == expected | {None: None}
    assert {name: column_name(name) for name in expected} == expected
