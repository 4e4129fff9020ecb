"""Helpers for preserving input rows through an operator and identifying them by key."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.columns import digest
from cartage.operators.joins import lookup_join, bloom_filter_matches

# Skew threshold: up to this many duplicates of a row are joined in one task. The rest are spread across all tasks.
COPIES_PER_TASK = 256

_NUMBERS_PER_TASK = 2**16
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in working_cols.items()),
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def with_row_key(rows: DataFrame) -> DataFrame:
    """Pack the rows and add ``row_key``, a digest shared only by rows that are equal in every column."""
    return pack_rows(rows).withColumn(
        "row_key", digest(F.to_json("row", _TIMESTAMP_OPTIONS))
    )


def with_copy_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of duplicate rows. Intended for narrow rows."""
    return replicate_rows(rows.groupBy(*rows.columns).count(), "count", "copy").drop(
        "count"
    )


def join_full_rows(
    selected_df: DataFrame, rows: DataFrame, copies_df: DataFrame
) -> DataFrame:
    """Join the ``row`` struct from the keyed ``rows`` onto narrow rows identified by ``row_key`` and ``copy``.

    ``copies_df`` is the materialized table of all indexed copies. The wide rows are deduplicated by key and shuffled
    once. Only rows with heavily skewed keys are read a second time and distributed to every task.
    """
    is_overflow = F.col("copy") >= COPIES_PER_TASK
    joined_df = rows.dropDuplicates(["row_key"]).join(
        selected_df.where(~is_overflow), "row_key"
    )
    overflow_df = copies_df.where(is_overflow)
    if overflow_df.isEmpty():
        return joined_df
    skewed_df = bloom_filter_matches(rows, overflow_df, "row_key").dropDuplicates(
        ["row_key"]
    )
    return joined_df.unionByName(
        lookup_join(
            selected_df.where(is_overflow),
            skewed_df,
            ["row_key"],
            "inner",
            probe=overflow_df,
        )
    )


def replicate_rows(
    rows: DataFrame, count_col: str, index_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based index. ``spread`` splits large counts across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_NUMBERS_PER_TASK))
    chunks_df = rows.where(F.col(count_col) > 0).withColumn(
        index_col, F.explode(chunk_starts)
    )
    indices = F.sequence(
        F.col(index_col),
        F.least(F.col(index_col) + _NUMBERS_PER_TASK, F.col(count_col)) - 1,
    )
    if spread:
        chunks_df = chunks_df.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
        )
    return chunks_df.withColumn(index_col, F.explode(indices))


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Embed a small config table in the query plan as a literal, so reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )
