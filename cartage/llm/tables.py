"""Corpus tables, each stored as a ``NAME.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
