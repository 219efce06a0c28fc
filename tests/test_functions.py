"""Tests for the column functions that parse provider strings and round numbers."""

from __future__ import annotations

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql.functions import expr

from pitchside.functions import calendar, parsing, rounding
from pitchside.operators.standings import first_empty_round
from tests.support import create_df


def evaluate_expression(spark, texts, expression) -> dict:
    df = create_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return dict(df.select("text", expression).collect())


def test_parse_round_number_uses_last_two_characters(spark):
    expected = {
        "Regular Season - 7": 7,
        "Regular Season - 42": 42,
        "Regular Season - 07": 7,
        "Regular Season - 12 ": 2,
        "Regular Season - 101": 1,
        "Regular Season - 100": None,
        "Regular Season - 0": None,
        "Regular Season -7": None,
        "Regular Season - 7\n": None,
        "Regular Season - ٧": None,
        "Regular Season": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, expected, parsing.parse_round_number("text"))
        == expected
    )


def test_parse_kickoff_requires_exact_format_and_valid_timestamp(spark):
    expected = {
        "2021-03-06T18:30:00+02:00": datetime(2021, 3, 6, 16, 30),
        "2021-12-31T23:30:00-00:45": datetime(2022, 1, 1, 0, 15),
        "2020-02-29T00:00:00+00:00": datetime(2020, 2, 29),
        "2021-03-14T02:30:00+00:00": datetime(2021, 3, 14, 2, 30),
        "2021-02-29T12:00:00+00:00": None,
        "2021-03-06T24:00:00+00:00": None,
        "2021-03-06T18:30:60+00:00": None,
        "2021-03-06T18:30:00+02:60": None,
        "2021-03-06T18:30:00Z": None,
        "2021-03-06 18:30:00+02:00": None,
        "2021-03-06T18:30:00+02:00\n": None,
        "TBD": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, expected, parsing.parse_kickoff_utc("text"))
        == expected
    )


def test_weeks_start_on_monday(spark):
    timestamps = [
        datetime(2022, 11, 6, 23, 59),
        datetime(2022, 11, 7),
        datetime(2023, 1, 1),
    ]
    df = create_df(
        spark, {"at": "timestamp_ntz"}, [{"at": timestamp} for timestamp in timestamps]
    )
    week_starts = (
        df.orderBy("at").select(calendar.week_start("at").cast("string")).collect()
    )
    assert [row[0] for row in week_starts] == ["2022-10-31", "2022-11-07", "2022-12-26"]


def test_rounding_matches_exact_fractions(spark):
    ratios_df = spark.range(1, 201).selectExpr(
        "explode(sequence(-id, id)) AS a", "id AS b"
    )
    rounded_df = ratios_df.select(
        "*",
        rounding.ratio("a", "b"),
        rounding.percentage("a", "b"),
        expr(rounding.percentage_sql("a", "b")),
        rounding.ratio_half_up("a", "b"),
    )
    for a, b, ratio, percentage, sql_percentage, half_up in rounded_df.collect():
        assert ratio == round(Fraction(100 * a, b)) / 100
        assert percentage == sql_percentage == round(Fraction(10000 * a, b)) / 100
        assert half_up == math.floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100


def test_first_empty_round_finds_gap_at_any_position(spark):
    rounds_df = spark.range(1, 101).selectExpr(
        "id AS gap", "explode(sequence(1, 99)) AS round"
    )
    gaps_df = (
        rounds_df.where("round <> gap").groupBy("gap").agg(first_empty_round("round"))
    )
    assert dict(gaps_df.collect()) == {gap: gap for gap in range(1, 101)}
