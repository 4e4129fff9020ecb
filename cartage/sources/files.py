"""Readers and writers for raw source files: sales as CSV, customers as JSON lines, telemetry as XML.

A source is a folder of files, or a single file, that any tool can read. Each write completes in a hidden staging
folder first. The staged files then replace those of the previous write, which are archived in another hidden folder.
No data is deleted, and files added by other writers are left untouched.
"""

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartage import schemas
from cartage.operators.frames import empty_frame
from cartage.sources.csv_files import CSV_DIALECT, read_by_header
from cartage.sources.storage import Storage

# Lists the files of the latest write and the moves that commit them.
_MANIFEST = "_written"
_XML_OPTIONS = {
    "rootTag": schemas.XML_ROOT_TAG,
    "rowTag": schemas.XML_ROW_TAG,
    "ignoreSurroundingSpaces": "false",
}
# Characters that XML 1.0 cannot represent.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
# XML and multiline CSV are not splittable, so each file must be small enough for one task.
_ROWS_PER_FILE = 1_000_000

# Source paths, relative to the raw folder.
SALES_SOURCE = "ventas_csv"
CUSTOMER_SOURCE = "clientes_json"
TELEMETRY_SOURCE = "gps_camiones.xml"


def write_sales_csv(sales: DataFrame, folder: str) -> str:
    """Overwrite the source with CSV files, each with a header, and return the folder."""
    writer = (
        sales.select(schemas.SALES.names)
        .write.format("csv")
        .options(header=True, **CSV_DIALECT)
    )
    return _replace_files(sales.sparkSession, writer, folder)


def read_sales_csv(
    spark: SparkSession, path: str, schema: StructType = schemas.SALES
) -> DataFrame:
    """Read sales from CSV files, matching columns by header name. Extra columns are appended as strings."""
    return read_by_header(spark, _recover_pending_write(spark, path), schema)


def write_customers_json(customers: DataFrame, folder: str) -> str:
    """Overwrite the source with JSON lines, omitting null fields, and return the folder."""
    writer = (
        customers.select(schemas.CUSTOMERS.names)
        .write.format("json")
        .option("ignoreNullFields", True)
    )
    return _replace_files(customers.sparkSession, writer, folder)


def read_customers_json(spark: SparkSession, path: str) -> DataFrame:
    """Read customers from JSON lines. Fields that are missing or have the wrong type are null."""
    return spark.read.schema(schemas.CUSTOMERS).json(
        _recover_pending_write(spark, path)
    )


def write_telemetry_xml(readings: DataFrame, folder: str) -> str:
    """Overwrite the source with XML documents, omitting null fields, and return the folder.

    Control characters that are invalid in XML are replaced with U+FFFD.
    """
    xml_columns = [
        F.regexp_replace(
            F.col(column).cast("string"), _INVALID_XML_CHARS, "\ufffd"
        ).alias(tag)
        for column, tag in zip(
            schemas.TELEMETRY.names, schemas.TELEMETRY_TAGS.names, strict=True
        )
    ]
    writer = (
        readings.select(xml_columns)
        .write.format("xml")
        .options(indent="", **_XML_OPTIONS)
    )
    return _replace_files(readings.sparkSession, writer, folder)


def read_telemetry_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read telemetry from XML documents as strings. Missing tags become null and empty tags become empty strings.

    Telemetry is optional, so a missing path returns an empty DataFrame instead of raising an error.
    """
    if not Storage(spark).exists(path):
        return empty_frame(spark, schemas.TELEMETRY)
    reader = (
        spark.read.format("xml").schema(schemas.TELEMETRY_TAGS).options(**_XML_OPTIONS)
    )
    return reader.load(_recover_pending_write(spark, path)).toDF(
        *schemas.TELEMETRY.names
    )


def _replace_files(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    storage, run_id = Storage(spark), uuid.uuid4().hex
    old_files = set(
        _read_manifest(storage, _recover_pending_write(spark, folder))["files"]
    ) & set(storage.names(folder))
    try:
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).save(
            f"{folder}/_new-{run_id}"
        )
    except BaseException:
        storage.discard(f"{folder}/_new-{run_id}")
        raise
    new_files = [
        name
        for name in storage.names(f"{folder}/_new-{run_id}")
        if name.startswith("part-")
    ]
    moves = [(name, f"_replaced-{run_id}/{name}") for name in old_files] + [
        (f"_new-{run_id}/{name}", name) for name in new_files
    ]
    storage.write_file(
        f"{folder}/{_MANIFEST}", json.dumps({"files": new_files, "moves": moves})
    )
    storage.finish_moves(folder, moves)
    storage.discard(f"{folder}/_new-{run_id}")
    return folder


def _recover_pending_write(spark: SparkSession, path: str) -> str:
    """Complete any file moves left pending by an interrupted write and return ``path``."""
    storage = Storage(spark)
    storage.finish_moves(path, _read_manifest(storage, path)["moves"])
    return path


def _read_manifest(storage: Storage, folder: str) -> dict[str, list]:
    path = f"{folder}/{_MANIFEST}"
    return (
        json.loads(storage.read_text(path))
        if storage.exists(path)
        else {"files": [], "moves": []}
    )
