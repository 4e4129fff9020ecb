"""Parsers for delivered files: sales CSV lines, customer JSON lines and telemetry XML documents.

Malformed input is flagged and retained; it never fails a job. All parsers accept batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cartage import schemas
from cartage.functions.parsing import is_blank
from cartage.operators.frames import with_computed_once
from cartage.sources.json_text import with_json_object

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_SALES_HEADER = ",".join(schemas.SALES.names)
# Matches a quoted or unquoted field and its trailing comma.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD = r'(?s)\A"(.*)"\z'

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_SENTINEL_TAG = "fin_de_documento"
# Content that XML allows outside the root element: whitespace, comments and processing instructions.
_XML_MISC = r"(?>\s+|<!--.*?-->|<\?.*?\?>)*+"
_LAST_END_TAG = rf"(?s)(</[^<>]++>{_XML_MISC})\z"
_EMPTY_ROOT_DOCUMENT = rf"(?s)\A{_XML_MISC}<[^<>]+/>{_XML_MISC}\z"
_CDATA_OR_UPPERCASE_IN_TAG = r"(?s)<(?:(!\[CDATA\[.*?\]\]>)|(/?[a-z_]*+)([A-Z]))"


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV data line into a row with the eleven sales fields as strings.

    Blank lines and headers are skipped. A line with the wrong field count is flagged as ``malformed`` and retains
    its available fields and its ``raw_text``.
    """
    line = F.col("linea")
    # Spark's built-in CSV function keeps state between rows, so one bad character can also corrupt the next line.
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    parsed = with_computed_once(
        lines.where(~is_blank(line) & (line != _SALES_HEADER)), "fields", fields
    )
    is_malformed = F.size("fields") != len(schemas.SALES)
    return parsed.select(
        "id_linea",
        "archivo",
        "recibido_en",
        *(
            _unquote(F.get("fields", index)).alias(name)
            for index, name in enumerate(schemas.SALES.names)
        ),
        is_malformed.alias("malformed"),
        F.when(is_malformed, line).alias("raw_text"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank JSON line into a row with the four customer fields.

    A line that is not a JSON object is flagged as ``malformed``, has null fields and retains its ``raw_text``.
    """
    line = F.col("linea")
    parsed = with_json_object(
        lines.where(~is_blank(line)), "fields", line, schemas.CUSTOMERS
    )
    is_malformed = F.col("fields").isNull()
    return parsed.select(
        "id_linea",
        "recibido_en",
        "fields.*",
        is_malformed.alias("malformed"),
        F.when(is_malformed, line).alias("raw_text"),
    )


def parse_telemetry_documents(documents: DataFrame) -> DataFrame:
    """Parse each XML document into a row with a ``readings`` array.

    A document that is not well-formed is flagged as ``malformed``, with its ``raw_text``, a ``reason`` and no
    readings. Documents that use custom entities are also flagged, since entity expansion could exhaust memory.
    """
    text = F.col("contenido")
    schema = StructType(
        [
            StructField(schemas.XML_ROW_TAG, ArrayType(schemas.TELEMETRY_TAGS)),
            StructField(_SENTINEL_TAG, StringType()),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "ignoreSurroundingSpaces": "false",
        "excludeAttribute": "true",
    }
    without_bom = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    with_sentinel = _insert_sentinel_tag(_mask_uppercase_tags(without_bom))
    root = F.col("root")
    is_well_formed = root[_CORRUPT_RECORD_COLUMN].isNull() & (
        root[_SENTINEL_TAG].isNotNull() | without_bom.rlike(_EMPTY_ROOT_DOCUMENT)
    )
    return with_computed_once(
        documents, "root", F.from_xml(with_sentinel, schema, options)
    ).select(
        "id_archivo",
        "recibido_en",
        F.when(is_well_formed, root[schemas.XML_ROW_TAG]).alias("readings"),
        (~is_well_formed).alias("malformed"),
        F.when(~is_well_formed, text).alias("raw_text"),
        F.when(is_well_formed, None)
        .when(text.contains("<!ENTITY"), "own_entity")
        .otherwise("malformed")
        .alias("reason"),
    )


def _insert_sentinel_tag(document: Column) -> Column:
    """Insert a sentinel before the last closing tag; in a well-formed document it parses as a child of the root.

    Spark's parser stops at the end of the root element and would ignore trailing content, even a second document.
    """
    return F.regexp_replace(
        document, _LAST_END_TAG, f"<{_SENTINEL_TAG}>1</{_SENTINEL_TAG}>$1"
    )


def _mask_uppercase_tags(document: Column) -> Column:
    """Double each tag's first uppercase letter. XML is case-sensitive, but Spark matches ``<Zona>`` to ``<zona>``."""
    return F.regexp_replace(document, _CDATA_OR_UPPERCASE_IN_TAG, "<$1$2$3$3")


def explode_readings(parsed_documents: DataFrame) -> DataFrame:
    """Explode well-formed documents into one row per reading, with the eight telemetry fields as strings."""
    readings = parsed_documents.select(
        "id_archivo", "recibido_en", F.inline("readings")
    )
    return readings.withColumnRenamed(schemas.XML_TIME_TAG, "fecha_hora")
