"""Tests for column expressions: string parsing, exact sums, date arithmetic, distances and business rules."""

import datetime
import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from cartage.functions import exact, geo, parsing, utc
from cartage.functions.fleet import is_alert
from cartage.functions.retail import expected_amount
from tests.support import parse_utc, create_df, collect_tuples

CASTABLE_INVALID_NUMBERS = [
    "1e3",
    "0x1p3",
    "1d",
    "NaN",
    "Infinity",
    ".5",
    "5.",
    "\t1",
    "1\n",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/D",
    "12,5",
    "10%",
    "0x1F",
    "٣",
    *CASTABLE_INVALID_NUMBERS,
]
INVALID_DATES = [
    None,
    "",
    "2026",
    "2026-1-2",
    "02/01/2026",
    "2026-02-29",
    "2026-13-01",
    "2026-01-02x",
    "+2026-01-02",
]
INVALID_TIMESTAMPS = [
    *INVALID_DATES,
    "2026-01-02",
    "2026-01-02 03",
    "2026-01-02 24:00:00",
    "2026-01-02 03:04:05Z",
]
PARSER_CASES = {
    parsing.parse_number: {"1.5": 1.5, " 3 ": 3.0, "+007": 7.0, "-2.50": -2.5}
    | dict.fromkeys(INVALID_NUMBERS),
    parsing.parse_whole_number: {
        "1.9": 1,
        " -1.9 ": -1,
        "+07": 7,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    parsing.parse_date: dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29T99"], datetime.date(2024, 2, 29)
    )
    | dict.fromkeys(INVALID_DATES),
    parsing.parse_utc_time: dict.fromkeys(
        ["2026-01-02 03:04:05", " 2026-01-02T03:04:05 "],
        parse_utc("2026-01-02 03:04:05"),
    )
    | dict.fromkeys(INVALID_TIMESTAMPS),
}


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", PARSER_CASES)
def test_parser_returns_parsed_value_or_null(spark, configure, convert, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = create_df(
        spark, "text string", [(text,) for text in PARSER_CASES[convert]]
    ).repartition(1)
    assert (
        dict(collect_tuples(df.withColumn("value", convert(F.col("text")))))
        == PARSER_CASES[convert]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_match_decimal_arithmetic(spark, partitions):
    rng = Random(1)
    groups = [
        ["1.005"],
        ["-1.005"],
        ["0.01", "0.02"],
        ["0.1"] * 10,
        ["1000000000000.01", "0.004", "0.001"],
    ]
    groups += [
        [f"{rng.uniform(-9, 99):.{digits}f}" for _ in range(4)]
        for digits in [1, 2, 3, 7] * 50
    ]
    df = create_df(
        spark,
        "key int, x double",
        [(key, float(text)) for key, group in enumerate(groups) for text in group],
    )
    agg_funcs = [exact.total, exact.rounded_total, exact.mean, exact.rounded_mean]
    result_df = (
        df.repartition(partitions)
        .groupBy("key")
        .agg(*(func("x").alias(func.__name__) for func in agg_funcs))
    )

    for key, total, rounded_total, mean, rounded_mean in collect_tuples(result_df):
        expected_total = sum(map(Decimal, groups[key]))
        expected_mean = expected_total / len(groups[key])
        assert (total, rounded_total) == (
            float(expected_total),
            round_to_cents(expected_total),
        )
        assert (mean, rounded_mean) == (
            float(expected_mean),
            round_to_cents(expected_mean),
        )


@pytest.mark.parametrize(
    ("values", "total"), [([None], None), ([None, 2.0], 2.0), ([1e300, 1e300], 2e300)]
)
def test_sums_ignore_nulls_and_handle_large_values(spark, values, total):
    df = create_df(spark, "x double", [(value,) for value in values])
    mean = total and total / sum(value is not None for value in values)
    assert collect_tuples(
        df.agg(exact.rounded_total("x").alias("a"), exact.rounded_mean("x").alias("b"))
    ) == [(total, mean)]


def test_date_arithmetic_uses_utc_before_and_after_epoch(spark):
    timestamps_df = create_df(
        spark,
        "t timestamp",
        [(parse_utc("2026-06-30 23:59:59"),), (parse_utc("1969-12-31 23:30:00"),)],
    )
    columns = [
        utc.utc_date("t"),
        utc.hour_of_day("t"),
        utc.period_start("t", utc.HOUR),
        utc.hour_label("t"),
    ]
    assert collect_tuples(timestamps_df.select(columns)) == [
        (
            datetime.date(2026, 6, 30),
            23,
            parse_utc("2026-06-30 23:00"),
            "2026-06-30T23",
        ),
        (
            datetime.date(1969, 12, 31),
            23,
            parse_utc("1969-12-31 23:00"),
            "1969-12-31T23",
        ),
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    coordinates = [(8, 9, 8, 9), (0, 179.5, 0, -179.5), (8, 0, -8, 180)]
    pairs_df = create_df(spark, "a double, b double, c double, d double", coordinates)
    distances = collect_tuples(
        pairs_df.select(geo.great_circle_km(*map(F.col, "abcd")))
    )
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    assert [km for (km,) in distances] == pytest.approx(
        [0, half_circumference / 180, half_circumference]
    )


def test_delayed_status_or_low_speed_triggers_alert(spark):
    expected_alerts = {
        ("RETRASADO", None): True,
        (None, 19.99): True,
        ("retrasado", 20): False,
        (None, None): False,
    }
    events_df = create_df(spark, "estado string, velocidad double", expected_alerts)
    assert collect_tuples(events_df.select(is_alert())) == [
        (alert,) for alert in expected_alerts.values()
    ]


def test_expected_amount_rounds_half_cents_away_from_zero(spark):
    sales_df = create_df(
        spark,
        "cantidad int, precio_unitario double, descuento double",
        [(1, 1.005, 0), (-3, 33.35, 0.1)],
    )
    assert collect_tuples(sales_df.select(expected_amount())) == [
        (Decimal("1.01"),),
        (Decimal("-90.05"),),
    ]


def test_expected_amount_uses_full_input_precision(spark):
    rows = [
        (1, 10.00499999999, 0.0),
        (3, 0.33499999999999996, 0.0),
        (1, 1.0, 0.005000000000000001),
    ]
    sales_df = create_df(
        spark, "cantidad int, precio_unitario double, descuento double", rows
    )
    assert collect_tuples(sales_df.select(expected_amount())) == [
        (Decimal("10.00"),),
        (Decimal("1.00"),),
        (Decimal("0.99"),),
    ]


def test_sum_preserves_cents_when_running_total_exceeds_double_precision(spark):
    values = [9e12] * 100 + [0.01] * 7 + [1e15 + 0.5, -1e15] + [-9e12] * 100
    assert collect_tuples(
        create_df(spark, "x double", [(value,) for value in values])
        .coalesce(1)
        .agg(exact.total("x"))
    ) == [(0.57,)]
