"""Export raw tables for file-based consumers. Each job returns the exported data as read back from the files."""

from pyspark.sql import DataFrame, SparkSession

from cartage.runtime import new_scratch_path
from cartage.sources import files
from cartage.sources.tables import read_table


def land_sales_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the raw sales as CSV. The round trip is lossless, except that empty strings are read back as null."""
    output_dir = export_dir or new_scratch_path(spark, "sales")
    files.write_sales_csv(read_table(spark, data_dir, "ventas"), output_dir)
    return files.read_sales_csv(spark, output_dir)


def land_customers_json(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the raw customers as JSON Lines. The round trip is lossless."""
    output_dir = export_dir or new_scratch_path(spark, "customers")
    files.write_customers_json(read_table(spark, data_dir, "clientes"), output_dir)
    return files.read_customers_json(spark, output_dir)


def land_telemetry_xml(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the raw truck readings as XML. The round trip is lossless for values that XML can represent."""
    output_dir = export_dir or new_scratch_path(spark, "telemetry")
    files.write_telemetry_xml(read_table(spark, data_dir, "gps_camiones"), output_dir)
    return files.read_telemetry_xml(spark, output_dir)
