"""Strict parsing of untrusted JSON strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cartage.operators.frames import with_computed_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_ONLY_VALID_ESCAPES = r'\A(?:[^\\]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+\z'
# The parser rejects the whole input if any number exceeds 1,000 digits. Digits beyond 400 do not affect a double.
_MAX_NUMBER_LENGTH = 1000
_STRING_OR_EXCESS_DIGITS = r'("(?:[^"\\]++|\\.)*+")|([0-9]{400})[0-9]++'


def with_json_object(
    rows: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``, which is null unless the input is exactly one JSON object.

    A field that is missing or has the wrong type is null and does not affect the other fields.

    If parsed directly, malformed input would look like an empty object, and trailing content would go undetected.
    The input is therefore wrapped in a two-element array. The second element is a sentinel that holds the
    hash of the input, so the input cannot forge it.
    """
    truncated = F.regexp_replace(text, _STRING_OR_EXCESS_DIGITS, "$1$2")
    sanitized = F.when(F.octet_length(text) > _MAX_NUMBER_LENGTH, truncated).otherwise(
        text
    )
    with_sentinel = F.concat(
        F.lit("["),
        sanitized,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(
        with_sentinel,
        ArrayType(StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])),
        _STRICT_JSON_OPTIONS,
    )
    has_valid_sentinel = (F.size(name) == 2) & (
        F.get(name, 1)[_SENTINEL_FIELD] == F.xxhash64(text)
    )
    # The backslash check short-circuits the more expensive regex for nearly all rows.
    has_valid_escapes = ~text.contains("\\") | text.rlike(_ONLY_VALID_ESCAPES)
    fields = F.when(
        has_valid_sentinel & has_valid_escapes,
        F.get(name, 0).dropFields(_SENTINEL_FIELD),
    )
    return with_computed_once(with_computed_once(rows, name, elements), name, fields)
