"""Synthetic data jobs: generate reproducible raw files of any size to load-test the lake without real data.

Each job returns the rows it wrote, cast to the silver layer's types.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from cartage.functions.utc import format_utc
from cartage.plans.silver import typed_reading_columns, typed_sale_columns
from cartage.runtime import new_scratch_path
from cartage.sources import files, synthetic
from cartage.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_RUN_TIME = datetime.datetime(2026, 6, 30, tzinfo=datetime.UTC)


def write_sales_source(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    run_date: datetime.date,
    output_dir: str,
) -> DataFrame:
    """Overwrite ``output_dir`` with ``num_rows`` synthetic sales, as CSV."""
    files.write_sales_csv(
        synthetic.generate_sales(spark, num_rows, seed, run_date), output_dir
    )
    raw_sales = files.read_sales_csv(spark, output_dir)
    return raw_sales.withColumns(typed_sale_columns(raw_sales))


def write_customer_source(
    spark: SparkSession, num_rows: int, seed: int, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with ``num_rows`` synthetic customers, as JSON Lines."""
    files.write_customers_json(
        synthetic.generate_customers(spark, num_rows, seed), output_dir
    )
    return files.read_customers_json(spark, output_dir)


def write_telemetry_source(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    run_time: datetime.datetime,
    output_dir: str,
) -> DataFrame:
    """Overwrite ``output_dir`` with ``num_rows`` synthetic truck readings, as XML."""
    readings = synthetic.generate_telemetry(spark, num_rows, seed, run_time)
    files.write_telemetry_xml(
        readings.withColumn("fecha_hora", format_utc("fecha_hora")), output_dir
    )
    return files.read_telemetry_xml(spark, output_dir).withColumns(
        typed_reading_columns()
    )


def generate_sales_source(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write a CSV source of synthetic sales, matching the number of sales in ``data_dir``."""
    num_rows = read_table(spark, data_dir, "ventas").count()
    output_dir = export_dir or new_scratch_path(spark, "sales")
    return write_sales_source(
        spark, num_rows, DEFAULT_SEED, DEFAULT_RUN_TIME.date(), output_dir
    )


def generate_customer_source(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write a JSON source of synthetic customers, matching the number of customers in ``data_dir``."""
    num_rows = read_table(spark, data_dir, "clientes").count()
    output_dir = export_dir or new_scratch_path(spark, "customers")
    return write_customer_source(spark, num_rows, DEFAULT_SEED, output_dir)


def generate_telemetry_source(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write an XML source of synthetic truck readings, matching the number of readings in ``data_dir``."""
    num_rows = read_table(spark, data_dir, "gps_camiones").count()
    output_dir = export_dir or new_scratch_path(spark, "telemetry")
    return write_telemetry_source(
        spark, num_rows, DEFAULT_SEED, DEFAULT_RUN_TIME, output_dir
    )
