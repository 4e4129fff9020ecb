"""Run a data quality check across multiple raw tables."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.operators.frames import union_all
from cartage.runtime import run_concurrently

SOURCES = ("ventas", "clientes", "gps_camiones")


def check_sources(
    spark: SparkSession,
    check: Callable[[str], DataFrame],
    table_names: Iterable[str] = SOURCES,
) -> DataFrame:
    """Run ``check`` on each table concurrently and union the results, with ``source_table`` as the first column."""

    def run_check(name: str) -> DataFrame:
        return check(name).select(F.lit(name).alias("source_table"), "*")

    return union_all(
        run_concurrently(spark, *(partial(run_check, name) for name in table_names))
    )
