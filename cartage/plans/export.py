"""Export each gold mart as a single sorted CSV file for a dashboard tool."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.operators.frames import union_all
from cartage.plans.gold import (
    FLEET_MART,
    MARTS,
    Mart,
    build_fleet_summary,
    build_sales_marts,
)
from cartage.plans.silver import (
    load_readings,
    silver_customers_clean,
    silver_sales_clean,
)
from cartage.runtime import materialize, run_concurrently, new_scratch_path
from cartage.sources.extracts import read_extract, write_extract
from cartage.sources.lake import Lake


def extract_path(export_dir: str, mart: Mart) -> str:
    """Return the path of a mart's extract. The path is stable, so a dashboard can link to it."""
    return f"{export_dir}/{mart.extract_name}/{mart.extract_name}.csv"


def export_mart(lake: Lake, export_dir: str, mart: Mart) -> None:
    """Overwrite a mart's extract from its stored table, so the two stay consistent."""
    write_extract(
        lake.table(mart.table).read(), mart.order(), extract_path(export_dir, mart)
    )


def publish_marts(lake: Lake, export_dir: str, marts: Mapping[Mart, DataFrame]) -> None:
    """Overwrite each mart's table, then its extract."""

    def publish(mart: Mart) -> None:
        mart.replace(lake, marts[mart])
        export_mart(lake, export_dir, mart)

    run_concurrently(lake.spark, *(partial(publish, mart) for mart in marts))


def read_extract_records(lake: Lake, export_dir: str) -> DataFrame:
    """Read back the extracts and return the position, key and main measure of every record."""

    def read_records(mart: Mart) -> DataFrame:
        extract = read_extract(
            lake.spark,
            extract_path(export_dir, mart),
            lake.table(mart.table).read().schema,
        )
        key_parts = [
            F.coalesce(F.col(key).cast("string"), F.lit("")) for key in mart.keys
        ]
        return extract.select(
            F.lit(mart.extract_name).alias("extract_name"),
            "record_no",
            F.concat_ws("|", *key_parts).alias("row_key"),
            F.col(mart.amount).alias("amount"),
        )

    return union_all(map(read_records, MARTS))


def bi_csv_export(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Build the four marts from ``data_dir``, export them, and return the exported records."""
    lake = Lake(spark, lake_dir)
    export_dir = export_dir or new_scratch_path(spark, "export")

    def export_sales() -> None:
        required_cols = [
            "id_cliente",
            "id_producto",
            "cantidad",
            "fecha",
            "canal",
            "monto",
        ]
        sales = materialize(silver_sales_clean(spark, data_dir).select(required_cols))
        publish_marts(
            lake,
            export_dir,
            build_sales_marts(sales, silver_customers_clean(spark, data_dir)),
        )

    def export_fleet() -> None:
        publish_marts(
            lake,
            export_dir,
            {FLEET_MART: build_fleet_summary(load_readings(spark, data_dir))},
        )

    run_concurrently(spark, export_sales, export_fleet)
    return read_extract_records(lake, export_dir)
