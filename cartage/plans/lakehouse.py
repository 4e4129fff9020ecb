"""The end-to-end batch job: raw sources through bronze, silver and gold to dashboard extracts.

Each layer reads the previous layer's stored tables, so every source is parsed and deduplicated once and all
outputs are consistent. Every output is overwritten atomically, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.exact import total
from cartage.operators.frames import union_all
from cartage.plans import layout
from cartage.plans.bronze import (
    ingest_customer_lines,
    ingest_sales_files,
    ingest_sales_lines,
    ingest_telemetry_documents,
)
from cartage.plans.export import publish_marts
from cartage.plans.gold import (
    CUSTOMER_MART,
    FLEET_MART,
    MARTS,
    MONTHLY_MART,
    build_fleet_summary,
)
from cartage.plans.refresh import publish_sales_marts
from cartage.plans.silver import clean_telemetry, store_sales
from cartage.runtime import run_concurrently, new_scratch_path
from cartage.sources import files
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table

# The nine tables of a run, each mapped to the column that is summed for its control total.
CONTROL_COLUMNS = {
    layout.BRONZE_SALES: None,
    layout.BRONZE_CUSTOMERS: None,
    layout.BRONZE_TELEMETRY: None,
    layout.SILVER_SALES: "monto",
    layout.SILVER_TELEMETRY: "toneladas",
    **{mart.table: mart.amount for mart in MARTS},
}
_PREVIEW_ROWS = {CUSTOMER_MART: 10, MONTHLY_MART: 20, FLEET_MART: 20}

# A step that writes one bronze table and returns it.
_IngestStep = Callable[[], DataFrame]


@dataclass(frozen=True)
class BatchRun:
    """The result of a batch run: control totals for its tables and previews of its marts."""

    totals: DataFrame
    previews: dict[str, DataFrame]


def run_batch(
    raw_dir: str,
    lake: Lake,
    export_dir: str,
    telemetry_source: str = files.TELEMETRY_SOURCE,
) -> BatchRun:
    """Run the job on the CSV, JSON and XML sources in ``raw_dir``.

    If the XML source is missing, the telemetry tables are emptied and the sales pipeline runs as usual.
    """
    spark = lake.spark
    customers = files.read_customers_json(spark, f"{raw_dir}/{files.CUSTOMER_SOURCE}")
    readings = files.read_telemetry_xml(spark, f"{raw_dir}/{telemetry_source}")
    return _run_pipeline(
        lake,
        export_dir,
        lambda: ingest_sales_files(lake, f"{raw_dir}/{files.SALES_SOURCE}"),
        lambda: lake.table(layout.BRONZE_CUSTOMERS).replace(customers),
        lambda: lake.table(layout.BRONZE_TELEMETRY).replace(readings),
    )


def run_on_deliveries(
    sales_lines: DataFrame,
    customer_lines: DataFrame,
    documents: DataFrame,
    lake: Lake,
    export_dir: str,
) -> BatchRun:
    """Run the job on raw text deliveries. Malformed lines and documents do not fail the job."""
    return _run_pipeline(
        lake,
        export_dir,
        lambda: ingest_sales_lines(lake, sales_lines),
        lambda: ingest_customer_lines(lake, customer_lines),
        lambda: ingest_telemetry_documents(lake, documents),
    )


def _run_pipeline(
    lake: Lake,
    export_dir: str,
    ingest_sales: _IngestStep,
    ingest_customers: _IngestStep,
    ingest_telemetry: _IngestStep,
) -> BatchRun:
    def run_sales_pipeline() -> None:
        store_sales(lake, *run_concurrently(lake.spark, ingest_sales, ingest_customers))
        publish_sales_marts(lake, export_dir)

    def run_fleet_pipeline() -> None:
        readings = lake.table(layout.SILVER_TELEMETRY).replace(
            clean_telemetry(ingest_telemetry())
        )
        publish_marts(lake, export_dir, {FLEET_MART: build_fleet_summary(readings)})

    run_concurrently(lake.spark, run_sales_pipeline, run_fleet_pipeline)
    return BatchRun(control_totals(lake), previews(lake))


def control_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total of each of the nine stored tables. Bronze is text, so its total is null."""

    def summarize_table(name: str, column: str | None) -> DataFrame:
        control_total = total(column) if column else F.lit(None).cast("double")
        summary = (
            lake.table(name)
            .read()
            .agg(F.count("*").alias("n_rows"), control_total.alias("total"))
        )
        return summary.select(F.lit(name).alias("table_name"), "*")

    return union_all(
        summarize_table(name, column) for name, column in CONTROL_COLUMNS.items()
    )


def previews(lake: Lake) -> dict[str, DataFrame]:
    """Return previews for checking a run: the top customers and the first rows of the monthly and fleet marts."""
    return {
        mart.table: lake.table(mart.table).read().orderBy(mart.order()).limit(num_rows)
        for mart, num_rows in _PREVIEW_ROWS.items()
    }


def lakehouse_run_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Run the full batch job on the raw text deliveries in ``data_dir`` and return the control totals."""
    deliveries = [
        read_table(spark, data_dir, name)
        for name in ("ventas_csv", "clientes_json", "gps_xml")
    ]
    return run_on_deliveries(
        *deliveries,
        Lake(spark, lake_dir),
        export_dir or new_scratch_path(spark, "export"),
    ).totals
