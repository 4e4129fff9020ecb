"""Tests for approximate percentiles and the weighted stratified sample, checked against the full sales table."""

import bisect
import math
import statistics
from collections import defaultdict

import pytest

from cartage.analytics import estimates
from tests.support import run_reference_sql, collect_dicts


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sales = group_rows(
        run_reference_sql("silver_sales_enriched", data_dir), "segmento", "canal"
    )
    result = group_rows(
        collect_dicts(estimates.approx_ticket_percentiles(spark, data_dir)),
        "segmento",
        "canal",
    )
    assert result.keys() == sales.keys()
    for key, (row,) in result.items():
        amounts = sorted(sale["monto"] for sale in sales[key])
        group_size = len(amounts)
        rank_tolerance = 0.001 * len(amounts) + 1
        assert row["n_sales"] == group_size
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect.bisect_left(amounts, row[name]) + 1
            max_rank = bisect.bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * group_size
                <= max_rank + rank_tolerance
            )


def test_stratified_sample_covers_all_strata_and_estimates_revenue(spark, data_dir):
    strata = group_rows(
        run_reference_sql("silver_sales_enriched", data_dir), "anio", "mes", "canal"
    )
    sample = group_rows(
        collect_dicts(estimates.sales_stratified_sample(spark, data_dir)),
        "anio",
        "mes",
        "canal",
    )
    assert sample.keys() == strata.keys()
    error = variance = 0
    for key, sampled_rows in sample.items():
        amounts = {sale["id_venta"]: sale["monto"] for sale in strata[key]}
        stratum_size, sample_size = len(amounts), math.ceil(len(amounts) / 100)
        sampled_rows.sort(
            key=lambda row: (row["id_venta"] is not None, row["id_venta"])
        )
        assert [row["draw_no"] for row in sampled_rows] == list(
            range(1, sample_size + 1)
        )
        assert all(
            (row["monto"], row["weight"])
            == (amounts[row["id_venta"]], stratum_size / sample_size)
            for row in sampled_rows
        )
        error += sum(row["weight"] * row["monto"] for row in sampled_rows) - sum(
            amounts.values()
        )
        variance += (
            stratum_size
            * stratum_size
            * statistics.pvariance(amounts.values())
            / sample_size
        )
    assert abs(error) <= 5 * math.sqrt(variance)
