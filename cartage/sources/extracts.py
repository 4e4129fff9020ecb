"""Extracts for dashboard tools, each a single sorted CSV file with a header."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartage.sources.csv_files import CSV_DIALECT
from cartage.sources.storage import Storage

_CSV_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    **CSV_DIALECT,
}


def write_extract(rows: DataFrame, order_by: Sequence[str | Column], path: str) -> None:
    """Write ``rows`` to a single CSV file at ``path``, sorted by ``order_by``, overwriting any existing extract.

    Rows are sorted and formatted in parallel, then one task writes the numbered lines to produce a single file.
    The file is written to a staging path and moved into place, so dashboards never read a partial file.
    """
    spark = rows.sparkSession
    line = F.to_csv(F.struct(*map(_format_plain_number, rows.schema)), _CSV_OPTIONS)
    header = spark.range(-1, 0, numPartitions=1).withColumn(
        "line", F.lit(",".join(rows.columns))
    )
    lines = header.union(
        rows.orderBy(*order_by).select(F.monotonically_increasing_id(), line)
    )
    storage = Storage(spark)
    staging_dir = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    try:
        lines.repartition(1).sortWithinPartitions("id").drop("id").write.option(
            "maxRecordsPerFile", 0
        ).text(staging_dir)
        (part_file,) = (
            name for name in storage.names(staging_dir) if name.startswith("part-")
        )
        storage.replace_file(f"{staging_dir}/{part_file}", path)
    finally:
        storage.discard(staging_dir)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract and add ``record_no``, each record's 1-based position in the file."""
    records = (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, **_CSV_OPTIONS)
        .csv(path)
    )
    # A multiline file is read as a single partition, so the generated IDs are consecutive from 0.
    return records.withColumn("record_no", F.monotonically_increasing_id() + 1)


def _format_plain_number(field: StructField) -> Column:
    """Format large amounts without scientific notation, since not all spreadsheets parse ``1.25E7``."""
    value = F.col(field.name)
    if not isinstance(field.dataType, DoubleType):
        return value
    decimal_value = value.try_cast("decimal(38,2)")
    return (
        F.when(decimal_value == value, decimal_value.cast("string"))
        .otherwise(value.cast("string"))
        .alias(field.name)
    )
