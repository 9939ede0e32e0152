"""Tests for schema normalisation, type casts and hour of week. Corrupt values are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import make_trip
from zoneflow.functions.week import (
    hour_of_week,
    hour_to_minute,
    minute_of_week,
    minutes_between,
    month_start,
)
from zoneflow.operators.cleaning import (
    clean,
    harmonise,
    incomplete,
    resolve_source_columns,
)
from zoneflow.schema import CLEANED_SCHEMA
from zoneflow.scratch import create_local_dataframe


@pytest.mark.parametrize(
    ("time", "hour"),
    [
        (datetime(2023, 3, 13, 0, 0, 59), 0.0),
        (datetime(2023, 3, 15, 12, 30), 60.5),
        (datetime(2023, 3, 19, 23, 59, 59, 999999), 167.98333333333332),
        pytest.param(datetime(2023, 3, 12, 2, 30), 146.5, id="daylight-saving gap"),
        pytest.param(datetime(1969, 12, 31, 23, 30, 0, 1), 71.5, id="before the epoch"),
        (None, None),
    ],
)
def test_hour_of_week(spark, time, hour):
    assert collect_sorted_rows(
        create_local_dataframe(spark, [(time,)], "t timestamp_ntz"), hour_of_week("t")
    ) == [(hour,)]


def test_hour_of_week_round_trips_for_every_minute(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2023-03-06' + id * INTERVAL 1 MINUTE AS t"
    hours_df = (
        spark.range(10080)
        .selectExpr("id", timestamp_expr)
        .withColumn("hour", hour_of_week("t"))
    )
    assert collect_sorted_rows(
        hours_df, "id", minute_of_week("t"), hour_to_minute("hour")
    ) == [(minute,) * 3 for minute in range(10080)]


def test_durations_and_months_use_wall_clock_time(spark):
    row = (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30, 0, 600000))
    timestamps_df = create_local_dataframe(
        spark, [row], "a timestamp_ntz, b timestamp_ntz"
    )
    result = collect_sorted_rows(
        timestamps_df,
        minutes_between("a", "b"),
        minutes_between("b", "a"),
        month_start("a"),
    )
    assert result == [(120.01, -120.01, date(2023, 3, 1))]


@pytest.mark.parametrize(
    ("column", "conversions"),
    [
        ("PULocationID int", {7: 7}),
        ("pulocationid float", {2.5: 2, math.nan: None}),
        (
            "pulocationid double",
            {2.9: 2, -2.9: -2, math.inf: None, 2.0**63: None, -1e19: None},
        ),
        ("pulocationid decimal(25, 1)", {Decimal("3.9"): 3, Decimal(10**22): None}),
        (
            "pulocationid string",
            {" +12 ": 12, "1.0": None, "5\n": None, "9" * 22: None, "": None},
        ),
        ("pulocationid boolean", {True: None}),
        (
            "fare_amount string",
            {".5": 0.5, "5.": 5, "-1E+2": -100, "1e999": None, "12d": None},
        ),
        (
            "fare_amount string",
            {"NaN": None, "Infinity": None, "$12.50": None, "12,50": None},
        ),
        ("FARE_AMOUNT decimal(6, 2)", {Decimal("12.50"): 12.5}),
        ("lpep_pickup_datetime date", {date(2021, 7, 1): datetime(2021, 7, 1)}),
        ("pickup_datetime bigint", {1_600_000_000: None}),
        (
            "pickup_datetime string",
            {
                "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
                "2021-11-31 00:00:00": None,
            },
        ),
        ("pickup_datetime string", {"2021": None, "2021-07-01 10:00:00+02:00": None}),
    ],
)
def test_type_conversion(spark, column, conversions):
    harmonised_df = harmonise(create_local_dataframe(spark, zip(conversions), column))
    assert harmonised_df.schema.simpleString() == CLEANED_SCHEMA[:5].simpleString()
    values = [
        next((v for v in row if v is not None), None) for row in harmonised_df.collect()
    ]
    assert values == list(conversions.values())


def test_preferred_alias_is_used_even_when_null(spark):
    raw_df = create_local_dataframe(
        spark, [(9.0, None)], "fare_amount double, Base_Passenger_Fare double"
    )
    assert collect_sorted_rows(harmonise(raw_df), "base_passenger_fare") == [(None,)]
    assert resolve_source_columns(raw_df.schema)["base_passenger_fare"] is not None


def test_only_incomplete_rows_are_filtered_out(spark):
    *_, pickup, dropoff = make_trip()
    implausible_row = (999, 0, -math.inf, dropoff, pickup)
    rows = [
        implausible_row,
        implausible_row,
        make_trip(fare=math.nan),
        (None, 2, 1.0, pickup, None),
    ]
    harmonised_df = create_local_dataframe(spark, rows, CLEANED_SCHEMA[:5])
    assert [row[:5] for row in collect_sorted_rows(clean(harmonised_df))] == [
        implausible_row
    ] * 2
    assert collect_sorted_rows(incomplete(harmonised_df), "missing_columns") == [
        ("base_passenger_fare",),
        ("pulocationid,dropoff_datetime",),
    ]
