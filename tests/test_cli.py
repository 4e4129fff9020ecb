"""Tests for the CLI, from synthetic data generation to reports."""

import pytest

from cartage import catalog, cli
from cartage.plans import gold, layout, silver
from cartage.sources.lake import Lake
from cartage.streaming.events import live_events_decode
from cartage.streaming.kpis import read_latest_snapshot
from tests.support import assert_same_rows, run_reference_sql, collect_dicts


@pytest.fixture
def command(spark, capsys):
    def run_command(*args) -> str:
        options = cli.parse_args(list(map(str, args)))
        options.command(spark, options)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_synthetic_data_to_streaming_kpis(command, lake, tmp_path):
    raw_dir = tmp_path / "raw"
    export_dir = tmp_path / "export"
    topic_dir = tmp_path / "topic"
    command(
        "generate",
        raw_dir,
        "--sales",
        2000,
        "--customers",
        100,
        "--readings",
        50,
        "--run-time",
        "2026-06-30",
    )
    assert "Control totals" in command("batch", raw_dir, lake.root, export_dir)
    assert lake.table(layout.SILVER_SALES).read().count() == 2000

    command("publish", "--folder", topic_dir, "--lake", lake.root)
    command("publish", "--folder", topic_dir, "--invent", 70)
    assert "camiones_activos" in command(
        "live", lake.root, export_dir, "--folder", topic_dir, "--once"
    )
    assert (
        sum(
            row["eventos_recibidos"]
            for row in collect_dicts(read_latest_snapshot(lake))
        )
        == 120
    )
    assert len(list(export_dir.glob("*/*.csv"))) == 5
    assert "settled_batch" in command("compact", lake.root)

    command("follow", "speed_comparison", lake.root, "--folder", topic_dir, "--once")
    assert (
        sum(
            row["n_events"]
            for row in collect_dicts(lake.table(layout.GOLD_SPEED_COMPARISON).read())
        )
        == 120
    )
    assert command("tables", lake.root).count("|true ") == 7
    assert "customer_key" in command("star", lake.root)
    assert command("unused", lake.root) == ""
    command("compact", lake.root)
    assert (
        command("unused", lake.root)
        == f"{lake.root}/gold/_streaming_kpis_actuales/00000002-replaced\n"
    )
    assert "|2000 " in command(
        "sql", lake.root, "SELECT sum(cantidad_compras) FROM gold_clientes"
    )

    command("follow", "truck_status", lake.root, "--folder", topic_dir, "--once")
    assert "|120 " in command(
        "sql", lake.root, "SELECT sum(n_events) FROM live_truck_status"
    )
    lake.spark.range(2, 10_001).toDF("id_cliente").write.parquet(str(tmp_path / "ids"))
    command("erase", tmp_path / "ids", lake.root, export_dir)
    assert "|[1] " in command(
        "sql", lake.root, "SELECT collect_set(id_cliente) FROM gold_dim_cliente"
    )
    assert (
        lake.table(layout.GOLD_SALES_FACTS).read().count()
        == lake.table(layout.SILVER_SALES).read().count()
        < 10
    )


def test_job_writes_tables_and_result_to_lake(command, lake, awkward):
    assert "unidades_vendidas" in command(
        "run", "gold_product_sales", awkward, "--lake", lake.root
    )
    for table in (layout.GOLD_PRODUCTS, "results/gold_product_sales"):
        assert_same_rows(
            collect_dicts(lake.table(table).read()),
            run_reference_sql("gold_product_sales", awkward),
        )


def test_live_command_defaults_to_truck_topic_and_ten_second_trigger():
    options = cli.parse_args(
        [
            "--conf",
            "spark.a=b=c",
            "live",
            "lake",
            "export",
            "--servers",
            "broker.example:9092",
        ]
    )
    assert (options.topic, options.every, options.conf) == (
        "gpscamiones",
        "10 seconds",
        [("spark.a", "b=c")],
    )


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == {
        *catalog.JOBS,
        *catalog.REPORTS,
        *catalog.LIVE_TABLES,
    }


@pytest.fixture(scope="module")
def compute(spark, awkward):
    lake = Lake(spark)
    upstream_jobs = [
        silver.silver_sales_enriched,
        silver.silver_telemetry_clean,
        gold.gold_monthly_channel_sales,
    ]
    for job in [*upstream_jobs, live_events_decode]:
        job(spark, awkward, lake.root)

    def run_report(name: str) -> list[dict]:
        cli.report(spark, cli.parse_args(["report", name, lake.root]))
        return collect_dicts(lake.table(f"reports/{name}").read())

    return run_report


@pytest.mark.parametrize("name", catalog.REPORTS)
def test_report_runs_on_stored_tables(name, outcome):
    assert outcome
