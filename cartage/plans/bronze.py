"""The bronze layer: raw deliveries parsed into their schemas, without cleaning or dropping any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartage.plans import layout
from cartage.runtime import materialize, run_concurrently
from cartage.schemas import SALES_TEXT
from cartage.sources.deliveries import (
    parse_customer_lines,
    parse_sales_lines,
    parse_telemetry_documents,
    explode_readings,
)
from cartage.sources.files import read_sales_csv
from cartage.sources.lake import Lake
from cartage.sources.tables import read_table


def ingest_sales_files(
    lake: Lake, source_dir: str, schema: StructType = SALES_TEXT
) -> DataFrame:
    """Overwrite bronze sales from a directory of CSV files in any column order. Columns not in the schema are kept."""
    return lake.table(layout.BRONZE_SALES).replace(
        read_sales_csv(lake.spark, source_dir, schema)
    )


def ingest_sales_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite bronze sales with the parsed lines. Malformed lines keep their raw text."""
    return lake.table(layout.BRONZE_SALES).replace(parse_sales_lines(lines))


def ingest_customer_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Overwrite bronze customers with the parsed lines. Malformed lines keep their raw text."""
    return lake.table(layout.BRONZE_CUSTOMERS).replace(parse_customer_lines(lines))


def ingest_telemetry_documents(lake: Lake, documents: DataFrame) -> DataFrame:
    """Overwrite bronze telemetry with the parsed readings, and the quarantine table with the malformed documents."""
    parsed = materialize(parse_telemetry_documents(documents))
    malformed = parsed.where("malformed").select(
        "id_archivo", "recibido_en", "raw_text", "reason"
    )
    readings, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(layout.BRONZE_TELEMETRY).replace(explode_readings(parsed)),
        lambda: lake.table(layout.QUARANTINE_DOCUMENTS).replace(malformed),
    )
    return readings


def bronze_sales_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the raw sales lines in ``data_dir`` into bronze."""
    return ingest_sales_lines(
        Lake(spark, lake_dir), read_table(spark, data_dir, "ventas_csv")
    ).drop("raw_text")


def bronze_customers_json(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the raw customer lines in ``data_dir`` into bronze."""
    return ingest_customer_lines(
        Lake(spark, lake_dir), read_table(spark, data_dir, "clientes_json")
    ).drop("raw_text")


def bronze_telemetry_xml(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the raw telemetry documents in ``data_dir`` into bronze."""
    return ingest_telemetry_documents(
        Lake(spark, lake_dir), read_table(spark, data_dir, "gps_xml")
    )
