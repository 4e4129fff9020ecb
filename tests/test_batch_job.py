"""End-to-end tests for the batch job and lake inspection."""

import csv
import re
import threading
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartage import schemas
from cartage.plans import erasure, export, landing, layout
from cartage.plans.erasure import erase_customers
from cartage.plans.gold import FLEET_MART, MARTS
from cartage.plans.inspection import PREVIEW_LIMITS, inspect_lake
from cartage.plans.lakehouse import lakehouse_run_on_deliveries, run_batch
from cartage.plans.silver import store_sales
from cartage.quality.rejects import sales_rejects
from cartage.sources import files
from cartage.sources.lake import Lake, Table
from tests.plain_parsers import parse_documents
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    get_file_mtimes,
    create_df,
    stopping_after,
    collect_tuples,
    write_raw_table,
)

REFERENCE_QUERIES = {
    layout.SILVER_SALES: "silver_sales_enriched",
    layout.SILVER_TELEMETRY: "silver_telemetry_clean",
    layout.GOLD_CUSTOMERS: "gold_customer_value",
    layout.GOLD_MONTHLY_SALES: "gold_monthly_channel_sales",
    layout.GOLD_PRODUCTS: "gold_product_sales",
    layout.GOLD_FLEET: "gold_fleet_summary",
}


@pytest.fixture(scope="module")
def raw_dir(spark, awkward, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("raw")
    landing.land_sales_csv(spark, awkward, f"{landing_dir}/{files.SALES_SOURCE}")
    landing.land_customers_json(
        spark, awkward, f"{landing_dir}/{files.CUSTOMER_SOURCE}"
    )
    landing.land_telemetry_xml(
        spark, awkward, f"{landing_dir}/{files.TELEMETRY_SOURCE}"
    )
    return str(landing_dir)


@pytest.fixture(scope="module")
def filled_lake(spark, tmp_path_factory) -> Lake:
    return Lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("export"))


@pytest.fixture(scope="module")
def run(raw_dir, filled_lake, export_dir):
    return run_batch(raw_dir, filled_lake, export_dir)


@pytest.mark.usefixtures("run")
@pytest.mark.parametrize("table", REFERENCE_QUERIES)
def test_table_matches_reference_sql(filled_lake, awkward, table):
    assert_same_rows(
        collect_dicts(filled_lake.table(table).read()),
        run_reference_sql(REFERENCE_QUERIES[table], awkward),
    )


def test_totals_extracts_and_previews_match_reference_sql(
    run, filled_lake, export_dir, awkward
):
    assert_same_rows(
        collect_dicts(run.totals), run_reference_sql("control_totals", awkward)
    )
    assert_same_rows(
        collect_dicts(export.read_extract_records(filled_lake, export_dir)),
        run_reference_sql("bi_csv_export", awkward),
    )
    assert [df.count() for df in run.previews.values()] == [10, 20, 20]
    top_customers = sorted(
        run_reference_sql("top_customers", awkward), key=lambda row: row.pop("rank_no")
    )
    assert collect_dicts(run.previews[layout.GOLD_CUSTOMERS]) == top_customers


@pytest.mark.usefixtures("run")
def test_inspection_returns_counts_and_previews_without_modifying_lake(
    filled_lake, awkward
):
    mtimes_before = get_file_mtimes(filled_lake.root)
    inspection = inspect_lake(filled_lake)
    row_counts = {
        row["table_name"]: row["n_rows"]
        for row in run_reference_sql("control_totals", awkward)
    }
    preview_counts = {
        name: min(limit, row_counts[name])
        for name, limit in PREVIEW_LIMITS.items()
        if name in row_counts
    }
    assert sorted(collect_tuples(inspection.report)) == sorted(
        (
            name,
            name != layout.GOLD_KPI_HISTORY,
            row_counts.get(name),
            preview_counts.get(name),
        )
        for name in PREVIEW_LIMITS
    )
    assert {
        name: df.count() for name, df in inspection.previews.items()
    } == preview_counts
    assert get_file_mtimes(filled_lake.root) == mtimes_before


def test_rerun_without_telemetry_after_crash_overwrites_all_outputs(
    raw_dir, lake, tmp_path, awkward, monkeypatch
):
    def simulate_crash(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_extract", simulate_crash)
        run_batch(raw_dir, lake, f"{tmp_path}/export")
    fleet_dtypes = lake.table(FLEET_MART.table).read().dtypes

    totals_df = run_batch(
        raw_dir, lake, f"{tmp_path}/export", telemetry_source="missing.xml"
    ).totals
    empty_totals = {"n_rows": 0, "total": None}
    full_totals = run_reference_sql("control_totals", awkward)
    assert_same_rows(
        collect_dicts(totals_df),
        [
            row | empty_totals if "gps" in row["table_name"] else row
            for row in full_totals
        ],
    )
    assert lake.table(FLEET_MART.table).read().dtypes == fleet_dtypes
    extract_paths = {
        mart: Path(export.extract_path(f"{tmp_path}/export", mart)) for mart in MARTS
    }
    assert all(path.exists() for path in extract_paths.values())
    assert list(csv.reader(extract_paths[FLEET_MART].read_text().splitlines())) == [
        [name for name, _ in fleet_dtypes]
    ]


def test_run_on_deliveries_matches_reference_sql_on_parsed_rows(
    spark, awkward, lake, tmp_path
):
    def parse_id(text: str | None) -> int | None:
        is_number = text and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
        return int(Decimal(text)) if is_number and abs(Decimal(text)) < 2**63 else None

    id_columns = schemas.SALES.names[:3]
    bronze_sales = run_reference_sql("bronze_sales_csv", awkward)
    parsed_tables = {
        "ventas": [
            row | {name: parse_id(row[name]) for name in id_columns}
            for row in bronze_sales
        ],
        "clientes": run_reference_sql("bronze_customers_json", awkward),
        "gps_camiones": parse_documents(awkward)[0],
    }
    for name, rows in parsed_tables.items():
        columns = schemas.RAW_TABLES[name].names
        write_raw_table(
            tmp_path / "parsed", name, [tuple(map(row.get, columns)) for row in rows]
        )
    totals_df = lakehouse_run_on_deliveries(spark, awkward, lake.root)
    assert_same_rows(
        collect_dicts(totals_df),
        run_reference_sql("control_totals", f"{tmp_path}/parsed"),
    )
    for table, query_name in REFERENCE_QUERIES.items():
        assert_same_rows(
            collect_dicts(lake.table(table).read()),
            run_reference_sql(query_name, f"{tmp_path}/parsed"),
        )


def test_erasure_removes_customer_rows_from_all_files(
    spark, raw_dir, lake, awkward, tmp_path, monkeypatch
):
    export_dir = f"{tmp_path}/export"
    run_batch(raw_dir, lake, export_dir)
    sales_rejects(spark, awkward, lake.root)
    mart_rows = run_reference_sql("gold_customer_value", awkward)
    erased_ids = sorted(row["id_cliente"] for row in mart_rows)[::2]
    ids_df = create_df(
        spark,
        "id_cliente bigint",
        [(key,) for key in [*erased_ids, erased_ids[0], None]],
    )
    with stopping_after(monkeypatch, Table, "replace", 1):
        erase_customers(ids_df, lake, export_dir)
    assert erase_customers(ids_df, lake, export_dir) == []

    parquet_contents = [
        pq.read_table(file).to_pylist() for file in Path(lake.root).rglob("*.parquet")
    ]
    csv_contents = [
        list(csv.DictReader(file.open(newline="")))
        for file in Path(export_dir).rglob("*.csv")
    ]
    assert {
        str(row.get("id_cliente"))
        for rows in parquet_contents + csv_contents
        for row in rows
    }.isdisjoint(map(str, erased_ids))
    assert_same_rows(
        collect_dicts(lake.table(layout.GOLD_CUSTOMERS).read()),
        [row for row in mart_rows if row["id_cliente"] not in erased_ids],
    )


def test_bronze_erasure_runs_concurrently_with_mart_refresh(
    spark, lake, tmp_path, monkeypatch
):
    def replace_and_signal(table: Table, df):
        stored_df = original_replace(table, df)
        if table.path.endswith(layout.BRONZE_SALES):
            bronze_erased.set()
        return stored_df

    sales = [
        (
            customer_id,
            customer_id,
            1,
            "1",
            "5",
            "0",
            "2026-01-15",
            "POS",
            "Centro",
            "GT",
            "5",
        )
        for customer_id in (1, 2)
    ]
    bronze_table = lake.table(layout.BRONZE_SALES)
    store_sales(
        lake,
        bronze_table.replace(create_df(spark, schemas.SALES, sales)),
        create_df(spark, schemas.CUSTOMERS, []),
    )
    bronze_erased = threading.Event()
    original_replace = Table.replace
    wait_results = []
    monkeypatch.setattr(Table, "replace", replace_and_signal)
    monkeypatch.setattr(
        erasure,
        "publish_sales_marts",
        lambda *_: wait_results.append(bronze_erased.wait(120)),
    )
    erase_customers(
        create_df(spark, "id_cliente bigint", [(1,)]), lake, f"{tmp_path}/export"
    )
    assert wait_results == [True] and collect_tuples(
        bronze_table.read().select("id_cliente")
    ) == [(2,)]
