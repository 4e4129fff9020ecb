"""Encode and decode truck events as the topic's JSON payloads. Works on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.parsing import is_blank, parse_utc_time
from cartage.functions.utc import format_utc
from cartage.operators.frames import with_computed_once
from cartage.schemas import EVENT_PAYLOAD
from cartage.sources.json_text import with_json_object
from cartage.sources.tables import read_table

_TIME_FIELD = "timestamp"
RECORD_COLUMNS = ["particion", "posicion", "recibido_en"]
EVENT_COLUMNS = [
    "event_time" if name == _TIME_FIELD else name for name in EVENT_PAYLOAD.names
]


def decode_records(records: DataFrame) -> DataFrame:
    """Parse every record into event columns, setting a rejection ``reason`` on invalid records."""
    payload = F.col("payload")
    parsed_df = with_json_object(records, "payload", F.col("valor"), EVENT_PAYLOAD)
    timestamped_df = with_computed_once(
        parsed_df, "event_time", parse_utc_time(payload[_TIME_FIELD])
    )
    rejection_reason = (
        F.when(is_blank(F.col("valor")), "empty")
        .when(payload.isNull(), "not_object")
        .when(payload[_TIME_FIELD].isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    flattened_df = timestamped_df.select(
        "*", "payload.*", rejection_reason.alias("reason")
    )
    return flattened_df.select(*RECORD_COLUMNS, "valor", *EVENT_COLUMNS, "reason")


def decode_events(records: DataFrame) -> DataFrame:
    """Return typed events for records that contain a JSON object with a valid timestamp. Other fields may be null."""
    return (
        decode_records(records)
        .where(F.col("event_time").isNotNull())
        .select(*RECORD_COLUMNS, *EVENT_COLUMNS)
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that ``decode_events`` drops, with the rejection ``reason``."""
    return (
        decode_records(records)
        .where(F.col("event_time").isNull())
        .select(*RECORD_COLUMNS, "valor", "reason")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON payload in ``valor``, using whichever event columns are present."""
    formatted_df = events.withColumn(_TIME_FIELD, format_utc("event_time"))
    fields = [name for name in EVENT_PAYLOAD.names if name in formatted_df.columns]
    return formatted_df.select(F.to_json(F.struct(fields)).alias("valor"))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events from the topic archive in ``data_dir`` as a batch DataFrame."""
    return decode_events(read_table(spark, data_dir, "gps_mensajes"))
