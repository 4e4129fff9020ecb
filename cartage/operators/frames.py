"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartage.runtime import setting


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_computed_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, and evaluate it only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it. Filters on a
    generator's output cannot be pushed below it, so the value is exploded from a single-element array.
    """
    return rows.withColumn(col_name, F.explode(F.array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without this setting, even a tiny result is cached, and later written, with the full shuffle partition count.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
