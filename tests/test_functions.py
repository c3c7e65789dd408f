import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorhouse.functions import draws, names, times
from sensorhouse.functions.columns import floor_divide
from sensorhouse.sources.tables import create_small_df

# In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
TIMES = [
    datetime(2023, 3, 12, 2, 30, 15, 5),
    datetime(2023, 11, 5, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]


def evaluate(spark, data_type, values, expression):
    df = create_small_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_floor_time_ignores_session_time_zone(hostile):
    floored = evaluate(
        hostile, "timestamp_ntz", TIMES, times.floor_time("x", times.HOUR)
    )
    assert floored == [
        time.replace(minute=0, second=0, microsecond=0) for time in TIMES
    ]


def test_instant_round_trip_preserves_wall_clock_time(hostile):
    assert (
        evaluate(
            hostile, "timestamp_ntz", TIMES, times.from_instant(times.to_instant("x"))
        )
        == TIMES
    )


def test_file_timestamp_preserves_time_in_dst_gap(hostile):
    label = times.format_file_timestamp(times.floor_time("x", times.MINUTE))
    assert evaluate(hostile, "timestamp_ntz", TIMES[:1], label) == [
        "2023-03-12 02-30-00"
    ]


def test_nanoseconds_are_floored_before_and_after_epoch(spark):
    converted = evaluate(
        spark,
        "bigint",
        [1999, 0, -1, -1000, -(2**63), None],
        times.from_nanoseconds("x"),
    )
    micros = [1, 0, -1, -1, -(2**63) // 1000]
    assert converted == [times.EPOCH + timedelta(microseconds=n) for n in micros] + [
        None
    ]


def test_floor_division_is_exact_for_any_long(spark):
    values = [2**63 - 1, -(2**63), -7, -6, 0, 7]
    assert evaluate(spark, "bigint", values, floor_divide("x", 3)) == [
        value // 3 for value in values
    ]


def test_length_checks_count_characters_and_name_limit_ignores_only_trailing_spaces(
    spark,
):
    values = ["\U0001f600" * 255, "x" * 256, "x" * 255 + "  ", "x" * 255 + "\t", None]
    assert evaluate(spark, "string", values, names.is_too_long("x")) == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert evaluate(spark, "string", values, names.exceeds_name_limit("x")) == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_is_lowercase_alpha_rejects_invalid_characters_and_lengths(spark):
    values = ["abc", "abc\n", "Abc", "ab", "abé", None]
    assert (
        evaluate(spark, "string", values, names.is_lowercase_alpha("x", 3, 3))
        == [True] + [False] * 5
    )


def test_clean_name_only_lowercases_ascii_and_trims_spaces_and_tabs(spark):
    assert evaluate(spark, "string", [" \tA BÉ\n \t"], names.clean_name("x")) == [
        "a bÉ\n"
    ]


@pytest.mark.parametrize("length", [8, 16, 64])
def test_random_names_are_unique_fixed_length_lowercase_strings(spark, length):
    generated = (
        spark.range(20_000)
        .select(draws.random_name("id", length, 0, "test"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert len(set(generated)) == len(generated)
    assert all(re.fullmatch(f"[a-z]{{{length}}}", name) for name in generated)


def test_random_numbers_are_uniform(spark):
    counts = dict(
        spark.range(30_000)
        .groupBy(draws.random_below(3, 0, "test", F.col("id")))
        .count()
        .collect()
    )
    assert counts.keys() == {0, 1, 2} and all(
        abs(count - 10_000) < 400 for count in counts.values()
    )
