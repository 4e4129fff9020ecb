"""Read CSV files by header name, tolerating reordered, missing or extra columns."""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartage.operators.frames import empty_frame

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns, followed by any extra columns as strings. Missing columns and empty fields are null.

    Names must match exactly. Duplicate names, including those that differ only in case, get underscores appended.
    A quick initial scan finds each file's header and detects multiline values. Only files with multiline values
    must be read by a single task; all others are splittable.
    """
    df = empty_frame(spark, schema)
    canonical_names = {name.lower(): name for name in schema.names}
    for header, is_multiline, files in _group_files_by_layout(spark, path):
        names = _sanitize_column_names(next(csv.reader([header])), canonical_names)
        fields = [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in names
        ]
        reader = spark.read.schema(StructType(fields)).options(
            header=True, multiLine=is_multiline, **CSV_DIALECT
        )
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files
        ]
        df = df.unionByName(reader.csv(escaped_paths), allowMissingColumns=True)
    return df


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> list[tuple[str, bool, list[str]]]:
    """Group files by header and presence of multiline values. The collected result is no larger than a file listing."""
    line = F.col("value")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = (
        spark.read.text(path)
        .where(F.trim(line) != "")
        .select("_metadata.file_path", line, position.alias("place"))
    )
    has_unbalanced_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    files = lines.groupBy("file_path").agg(
        F.min_by(line, "place").alias("header"),
        F.array_max(F.collect_set(has_unbalanced_quotes)).alias("has_line_breaks"),
    )
    return sorted(
        files.groupBy("header", "has_line_breaks")
        .agg(F.collect_list("file_path"))
        .collect()
    )


def _sanitize_column_names(
    header: list[str], canonical_names: dict[str, str]
) -> list[str]:
    names = []
    for name in header:
        while (
            not name
            or name in names
            or canonical_names.setdefault(name.lower(), name) != name
        ):
            name += "_"
        names.append(name)
    return names
