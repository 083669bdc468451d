"""Tests for cleaning and parsing raw values. The corrupted values are synthetic."""

from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgersift.functions import times
from ledgersift.functions.cleaning import (
    WHITESPACE_CHARS,
    clean_amount,
    clean_code,
    clean_key,
)
from ledgersift.sources.tabular import create_local_df


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@given(
    st.lists(
        st.text(WHITESPACE_CHARS + "aZ0~!\u00e9\u200b", max_size=5),
        min_size=200,
        max_size=200,
    )
)
def test_clean_key_trims_only_surrounding_whitespace(spark, keys):
    assert apply_column_function(spark, clean_key, keys) == {
        key: key.strip() or None for key in keys
    }


def test_clean_code_maps_only_exact_unknown_markers(spark):
    expected = {
        None: "-1",
        "": "-1",
        "UNK": "-1",
        "nan": "-1",
        "unk": "unk",
        "UNK ": "UNK ",
        "01": "01",
    }
    assert apply_column_function(spark, clean_code, expected) == expected


def test_clean_amount_parses_only_finite_decimals(spark):
    valid_amounts = {
        "1500": 1500.0,
        " +5 ": 5.0,
        "005": 5.0,
        "1.500e+03": 1500.0,
        "-.5": -0.5,
        "9" * 20: 1e20,
    }
    invalid_amounts = [
        None,
        "",
        "NaN",
        "12d",
        "5f",
        "$5",
        "1,200.00",
        "\uff11\uff12",
        "1e999",
        "9" * 400,
        "0x1p3",
        "1\n",
        ".",
    ]
    expected = valid_amounts | dict.fromkeys(invalid_amounts, 0.0)
    assert apply_column_function(spark, clean_amount, expected) == expected


def test_out_of_range_times_roll_over_and_have_null_hour(spark):
    expected = {
        "9:05:00": (datetime(2020, 1, 2, 9, 5), 9),
        "25:00:00": (datetime(2020, 1, 3, 1), None),
        "23:59:60": (datetime(2020, 1, 3), None),
        "22:00:00.000125": (datetime(2020, 1, 2, 22, 0, 0, 125), None),
        "14:05": (None, None),
        " 9:05:00": (None, None),
        None: (None, None),
    }

    def parse_timestamp_and_hour(time):
        return F.struct(times.event_timestamp(F.lit(1), time), times.hour_of_day(time))

    assert {
        text: tuple(parsed)
        for text, parsed in apply_column_function(
            spark, parse_timestamp_and_hour, expected
        ).items()
    } == expected


def test_out_of_range_timestamps_are_null(spark):
    min_day, max_day = ((day - times.BASE_DATE).days for day in (date.min, date.max))
    expected = {
        min_day - 2: None,
        min_day - 1: "0001-01-01 01:00:00",
        max_day - 1: "9999-12-31 01:00:00",
        max_day: None,
        2**31 - 1: None,
        -(2**31): None,
    }
    actual = apply_column_function(
        spark,
        lambda day: times.event_timestamp(day, F.lit("25:00:00")).cast("string"),
        expected,
        "int",
    )
    assert actual == expected


def test_night_flag_covers_10pm_to_6am(spark):
    expected = {21: 0, 22: 1, 0: 1, 5: 1, 6: 0, None: 0}
    assert apply_column_function(spark, times.night_flag, expected, "int") == expected


def test_epoch_seconds_round_down_before_and_after_epoch(spark):
    expected = {
        "1970-01-01 00:00:01.9": 1,
        "1969-12-31 23:59:59.9": -1,
        "2020-03-08 02:30:00": 1_583_634_600,
    }
    assert (
        apply_column_function(
            spark,
            lambda text: times.epoch_seconds(text.cast("timestamp_ntz")),
            expected,
        )
        == expected
    )
