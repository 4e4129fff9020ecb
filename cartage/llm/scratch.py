"""Temporary tables whose disk space is freed as soon as an operator is done with them."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartage.runtime import new_scratch_path
from cartage.sources.storage import Storage

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``runtime.materialize`` whose tables are deleted when the context exits.

    Tables are written to a new directory under ``spark.checkpoint.dir``, so they survive executor loss.
    """
    scratch_dir = new_scratch_path(spark, "work")
    table_ids = itertools.count()

    def materialize_table(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_table
    finally:
        Storage(spark).discard(scratch_dir)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark only cleans up unused shuffle files after a GC."""
    spark.sparkContext._jvm.System.gc()
