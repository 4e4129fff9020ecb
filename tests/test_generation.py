"""Tests that synthetic sources follow their expected distributions and are reproducible on any cluster."""

import datetime
import math
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from cartage.functions.draws import RandomColumns
from cartage.plans import generation
from cartage.sources import synthetic
from tests.support import parse_utc, collect_dicts, read_raw_table, collect_tuples

MAX_STANDARD_ERRORS = 5


def get_validated_columns(rows: list[dict], expected_count: int) -> dict[str, list]:
    """Return values by column, asserting that IDs run from 1 to ``expected_count`` and there are no nulls."""
    columns = {name: [row[name] for row in rows] for name in rows[0]}
    assert sorted(next(iter(columns.values()))) == list(range(1, expected_count + 1))
    assert not any(None in values for values in columns.values())
    return columns


def assert_uniform(values: list[float], low: float, high: float) -> None:
    assert low <= min(values) <= low + (high - low) / 100
    assert high - (high - low) / 100 <= max(values) <= high
    standard_error = statistics.pstdev(values) / math.sqrt(len(values))
    assert statistics.fmean(values) == pytest.approx(
        (low + high) / 2, abs=MAX_STANDARD_ERRORS * standard_error
    )


def assert_proportions(
    values: list[str], expected_proportions: dict[str, float]
) -> None:
    counts = Counter(values)
    assert counts.keys() == expected_proportions.keys()
    for category, proportion in expected_proportions.items():
        standard_error = math.sqrt(proportion * (1 - proportion) / len(values))
        assert counts[category] / len(values) == pytest.approx(
            proportion, abs=MAX_STANDARD_ERRORS * standard_error
        )


def test_sales_source(spark, sample):
    rows = collect_dicts(generation.generate_sales_source(spark, sample))
    sales = get_validated_columns(rows, read_raw_table(sample, "ventas").num_rows)
    ranges = {
        "id_cliente": (1, 10_000),
        "id_producto": (1, 500),
        "cantidad": (1, 5),
        "precio_unitario": (10, 500),
        "descuento": (0, 0.2),
    }
    for name, bounds in ranges.items():
        assert_uniform(sales[name], *bounds)
    for col_a, col_b in combinations(ranges, 2):
        assert abs(
            statistics.correlation(sales[col_a], sales[col_b])
        ) < MAX_STANDARD_ERRORS / math.sqrt(len(rows))
    assert_uniform(
        [(datetime.date(2026, 6, 30) - day).days for day in sales["fecha"]], 0, 364
    )
    assert_proportions(
        sales["canal"], {"POS": 0.40, "WEB": 0.42, "APP": 0.162, "MARKETPLACE": 0.018}
    )
    assert_proportions(
        sales["tienda"], {f"Tienda-{number}": 1 / 25 for number in range(1, 26)}
    )
    assert set(sales["pais"]) == {"Guatemala"}
    for row in rows:
        amount = (
            row["cantidad"]
            * Decimal(str(row["precio_unitario"]))
            * (1 - Decimal(str(row["descuento"])))
        )
        assert row["monto"] == float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_customer_source(spark, sample):
    rows = collect_dicts(generation.generate_customer_source(spark, sample))
    customers = get_validated_columns(rows, read_raw_table(sample, "clientes").num_rows)
    assert_proportions(customers["segmento"], synthetic.SEGMENT_SHARES)
    assert_proportions(customers["ciudad"], synthetic.CITY_SHARES)
    assert_uniform(customers["antiguedad_meses"], 1, 72)


def test_telemetry_source(spark, sample):
    rows = collect_dicts(generation.generate_telemetry_source(spark, sample))
    readings = get_validated_columns(
        rows, read_raw_table(sample, "gps_camiones").num_rows
    )
    assert_proportions(
        readings["id_camion"], {f"CAM-{number:03d}": 0.01 for number in range(1, 101)}
    )
    assert_proportions(readings["zona"], dict.fromkeys(synthetic.ZONES, 0.2))
    assert_proportions(
        readings["estado"], {"ACTIVO": 0.6, "RETRASADO": 0.2, "MANTENIMIENTO": 0.2}
    )
    for name, bounds in {
        "velocidad": (5, 90),
        "toneladas": (1, 25),
        "capacidad_patio": (40, 100),
    }.items():
        assert_uniform(readings[name], *bounds)
    minutes_ago = [
        (parse_utc("2026-06-30") - timestamp).total_seconds() / 60
        for timestamp in readings["fecha_hora"]
    ]
    assert_uniform(minutes_ago, 1, 1440)
    assert all(minutes.is_integer() for minutes in minutes_ago)


def test_random_values_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(seed: int, partitions: int) -> list[tuple]:
        return collect_tuples(
            spark.range(500, numPartitions=partitions).withColumn(
                "x", RandomColumns("id", seed).fraction("x")
            )
        )

    assert (
        generate_rows(seed=1, partitions=1)
        == generate_rows(seed=1, partitions=7)
        != generate_rows(seed=2, partitions=7)
    )
