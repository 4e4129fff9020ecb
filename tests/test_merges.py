"""Deliveries give the same tables in any order, in any batches, twice, and after a stop."""

import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage import cli, schemas
from cartage.plans import gold, history, layout, merges, refresh, silver
from cartage.sources import files
from cartage.sources.lake import Table
from cartage.sources.tables import read_table
from tests.plain_parsers import parse_documents
from tests.support import (
    assert_same_rows,
    parse_utc,
    run_reference_sql,
    collect_dicts,
    create_df,
    stopping_after,
    collect_tuples,
    write_raw_table,
)


def make_out_of_order_batches(lines: DataFrame) -> list[DataFrame]:
    """The lines in two interleaved batches, of which the first comes again at the end."""
    return [lines.where(F.col("id_linea") % 2 == remainder) for remainder in (1, 0, 1)]


def create_sales_lines_df(spark, *sales: tuple[int, str, str]) -> DataFrame:
    texts = [
        f"{sale},1,1,1,1,0,{day},POS,Centro,GT,{amount}" for sale, day, amount in sales
    ]
    lines = [
        (place, "a.csv", parse_utc("2026-07-01"), text)
        for place, text in enumerate(texts)
    ]
    return create_df(spark, schemas.SALES_LINES, lines)


def create_raw_sales_df(spark, *sales: tuple[int, int, str, str]) -> DataFrame:
    rows = [
        (sale, buyer, 1, "1", amount, "0", day, "POS", "Centro", "GT", amount)
        for sale, buyer, day, amount in sales
    ]
    return create_df(spark, schemas.SALES, rows)


def merge_and_refresh(
    lake, lines: DataFrame, mart: gold.Mart = gold.MONTHLY_MART
) -> DataFrame:
    merges.merge_deliveries(lake, lines)
    return refresh.refresh_mart(lake, mart)


@pytest.fixture
def three_months(spark, lake):
    """A lake with one sale of 10 in each month from January to March, each by another buyer, and its monthly mart."""
    sales = create_raw_sales_df(
        spark, *((month, month, f"2026-0{month}-15", "10") for month in (1, 2, 3))
    )
    silver.store_sales(lake, sales, create_df(spark, schemas.CUSTOMERS, []))
    refresh.refresh_mart(lake, gold.MONTHLY_MART)
    return lake


def test_only_sales_with_a_repeated_id_are_sorted_for_their_greatest_row(
    spark, lake, monkeypatch
):
    contested, keep = [], silver.keep_greatest
    monkeypatch.setattr(
        silver,
        "keep_greatest",
        lambda rows, keys: contested.append(rows.count()) or keep(rows, keys),
    )
    amounts = [
        *((sale, "10") for sale in range(50)),
        (1, "20"),
        (2, "10"),
        (None, "1"),
        (None, "2"),
        (99, "-1"),
    ]
    sales = create_raw_sales_df(
        spark, *((sale, 1, "2026-01-15", amount) for sale, amount in amounts)
    )
    stored = collect_tuples(
        silver.store_sales(lake, sales, create_df(spark, schemas.CUSTOMERS, [])).select(
            "id_venta", "monto"
        )
    )
    assert len(stored) == 51 and dict(stored) == dict.fromkeys(range(50), 10) | {
        1: 20,
        None: 2,
    }
    assert sum(contested) == 6


def test_sales_and_their_mart_do_not_depend_on_how_lines_are_batched(
    spark, lake, awkward
):
    silver.silver_sales_enriched(spark, awkward, lake.root)
    for lines in make_out_of_order_batches(read_table(spark, awkward, "ventas_csv")):
        mart = merge_and_refresh(lake, lines)
    assert_same_rows(
        collect_dicts(merges.read_current_sales(lake)),
        run_reference_sql("sales_upsert", awkward),
    )
    assert_same_rows(
        collect_dicts(mart),
        run_reference_sql("gold_monthly_incremental", awkward),
        ignoring=["changed"],
    )
    quarantined = collect_dicts(lake.table(layout.QUARANTINE_SALES_LINES).read())
    assert {line["reason"] for line in quarantined} == {"malformed", "no_id"}
    assert len(quarantined) == sum(
        file["quarantined"]
        for file in run_reference_sql("sales_delivery_effects", awkward)
    )


def test_a_correction_that_moves_a_sale_rewrites_only_its_two_months(
    spark, three_months
):
    tables = [
        three_months.table(name)
        for name in (layout.SILVER_SALES, layout.GOLD_MONTHLY_SALES)
    ]
    january = [table.read(["2026-01"]).inputFiles() for table in tables]
    mart = merge_and_refresh(
        three_months, create_sales_lines_df(spark, (2, "2026-03-01", "5"))
    )
    assert sorted(collect_tuples(mart.select("mes", "ventas_totales"))) == [
        (1, 10),
        (3, 15),
    ]
    assert [table.read(["2026-01"]).inputFiles() for table in tables] == january


@pytest.mark.parametrize(
    "tables_written",
    [0, 1, 2],
    ids=["before the sales", "before the lines", "before the mart"],
)
def test_a_merge_that_stops_between_its_tables_can_be_run_again(
    spark, three_months, monkeypatch, tables_written
):
    lines = create_sales_lines_df(spark, (1, "2026-01-15", "0"), (4, "2026-03-01", "5"))
    with stopping_after(monkeypatch, Table, "replace_partitions", tables_written):
        merge_and_refresh(three_months, lines)
    assert merges.read_current_sales(three_months).count() == 3

    mart = merge_and_refresh(three_months, lines)
    assert sorted(collect_tuples(mart.select("mes", "ventas_totales"))) == [
        (2, 10),
        (3, 15),
    ]
    assert sorted(
        collect_tuples(merges.read_current_sales(three_months).select("id_venta"))
    ) == [(2,), (3,), (4,)]


def test_a_refresh_does_not_sum_untouched_customers_again(spark, three_months):
    mart = refresh.refresh_mart(three_months, gold.CUSTOMER_MART)
    three_months.table(layout.GOLD_CUSTOMERS).replace(
        mart.withColumn("total_compra", F.lit(-1.0))
    )
    moved_to_buyer_one = create_sales_lines_df(spark, (2, "2026-02-15", "5"))
    mart = merge_and_refresh(three_months, moved_to_buyer_one, gold.CUSTOMER_MART)
    assert sorted(collect_tuples(mart.select("id_cliente", "total_compra"))) == [
        (1, 15),
        (3, -1),
    ]


def test_merges_and_reports_build_on_the_latest_batch_run(spark, lake, tmp_path):
    raw = str(tmp_path / "raw")
    data = tmp_path / "data"
    export = str(tmp_path / "export")
    files.write_customers_json(
        create_df(spark, schemas.CUSTOMERS, [(1, "Nuevo", "Petén", 1)]),
        f"{raw}/{files.CUSTOMER_SOURCE}",
    )
    write_raw_table(
        data,
        "ventas_csv",
        collect_tuples(create_sales_lines_df(spark, (9, "2026-03-01", "5"))),
    )
    write_raw_table(
        data,
        "clientes_json",
        [(1, parse_utc("2026-07-01"), '{"id_cliente": 1, "segmento": "Premium"}')],
    )
    write_raw_table(data, "gps_xml", [(1, parse_utc("2026-07-01"), "<telemetria>")])

    def customer_after(command, source: str) -> list[tuple]:
        command(spark, cli.parse_args([command.__name__, source, lake.root, export]))
        return collect_tuples(
            lake.table(layout.GOLD_CUSTOMERS).read().select("segmento", "total_compra")
        )

    sales = [(1, 1, "2026-01-15", "10"), (2, 1, "2026-02-15", "20")]
    for known, total in [(sales[:1], 10), (sales, 30)]:
        files.write_sales_csv(
            create_raw_sales_df(spark, *known), f"{raw}/{files.SALES_SOURCE}"
        )
        assert customer_after(cli.batch, raw) == [("Nuevo", total)]
        assert customer_after(cli.merge, str(data)) == [("Premium", total + 5)]

    cli.report(spark, cli.parse_args(["report", "best_sellers", lake.root]))
    assert collect_tuples(
        lake.table("reports/best_sellers").read().select("segmento", "revenue")
    ) == [("Premium", 35)]
    assert collect_tuples(
        lake.table(layout.QUARANTINE_DOCUMENTS).read().select("id_archivo", "reason")
    ) == [(1, "malformed")]


def test_customers_and_their_history_do_not_depend_on_how_lines_are_batched(
    spark, lake, awkward
):
    master = silver.silver_customers_clean(spark, awkward)
    silver.store_customers(lake, read_table(spark, awkward, "clientes"))
    for lines in make_out_of_order_batches(read_table(spark, awkward, "clientes_json")):
        merges.merge_deliveries(lake, customer_lines=lines)
        versions = history.update_customer_history(lake, master, lines)
    assert_same_rows(
        collect_dicts(merges.read_current_customers(lake)),
        run_reference_sql("customer_upsert", awkward),
    )
    assert_same_rows(
        collect_dicts(versions), run_reference_sql("customer_history", awkward)
    )
    parsed = run_reference_sql("bronze_customers_json", awkward)
    quarantined = collect_tuples(
        lake.table(layout.QUARANTINE_CUSTOMER_LINES).read().select("id_linea")
    )
    assert sorted(quarantined) == sorted(
        (line["id_linea"],) for line in parsed if line["id_cliente"] is None
    )


def test_only_the_first_reading_with_an_unseen_id_is_added_and_only_once(
    spark, lake, awkward, tmp_path
):
    delivered, _ = parse_documents(awkward)
    write_raw_table(
        tmp_path,
        "gps_camiones",
        [tuple(map(row.get, schemas.TELEMETRY.names)) for row in delivered],
    )
    typed = {
        tuple(row.pop("as_sent").values()): row
        for row in run_reference_sql("typed_readings", str(tmp_path))
    }
    candidates = [
        row | typed[tuple(map(row.get, schemas.TELEMETRY.names))] for row in delivered
    ]

    def precedence(row: dict) -> tuple:
        values = [
            (row[name] is not None, row[name]) for name in schemas.TELEMETRY.names
        ]
        return datetime.datetime.max - row["recibido_en"], -row["id_archivo"], values

    expected = [
        row | {"id_archivo": None}
        for row in run_reference_sql("silver_telemetry_clean", awkward)
    ]
    seen = {None, *(row["id_evento"] for row in expected)}
    for row in sorted(candidates, key=precedence, reverse=True):
        if row["id_evento"] not in seen and row["id_camion"] is not None:
            seen.add(row["id_evento"])
            expected.append({name: row[name] for name in expected[0]})

    assert_same_rows(
        collect_dicts(merges.telemetry_append_new(spark, awkward, lake.root)), expected
    )
    assert_same_rows(
        collect_dicts(
            merges.append_new_readings(lake, read_table(spark, awkward, "gps_xml"))
        ),
        expected,
    )


def test_the_nightly_job_takes_over_from_a_batch_run_and_leaves_marts_that_agree(
    spark, lake, awkward, tmp_path
):
    def column_total(table: str, column: str) -> int:
        return sum(row[column] or 0 for row in collect_dicts(lake.table(table).read()))

    gold.gold_monthly_channel_sales(spark, awkward, lake.root)
    cli.merge(
        spark, cli.parse_args(["merge", awkward, lake.root, str(tmp_path / "export")])
    )
    mart = collect_dicts(lake.table(layout.GOLD_MONTHLY_SALES).read())
    assert_same_rows(
        mart,
        run_reference_sql("gold_monthly_incremental", awkward),
        ignoring=["changed"],
    )
    assert_same_rows(
        collect_dicts(merges.read_current_customers(lake)),
        run_reference_sql("customer_upsert", awkward),
    )
    assert column_total(layout.SILVER_TELEMETRY, "id_archivo") > 0

    sales = run_reference_sql("sales_upsert", awkward)
    assert column_total(layout.GOLD_CUSTOMERS, "cantidad_compras") == len(sales)
    assert column_total(layout.GOLD_PRODUCTS, "unidades_vendidas") == sum(
        sale["cantidad"] or 0 for sale in sales
    )
    assert len(list(tmp_path.glob("export/*/*.csv"))) == 4
