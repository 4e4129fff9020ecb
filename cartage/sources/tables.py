"""Readers for the raw tables, each stored as a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cartage.schemas import RAW_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Timestamps stored without a time zone are treated as UTC."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read a raw table as a stream, splitting a large backlog into micro-batches of about ``max_bytes_per_trigger``."""
    # The streaming file source requires a directory unless given a glob; this glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(RAW_TABLES[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path_glob)
    )
