"""A streaming log of trucks that have stopped reporting, for dispatch to investigate.

Inactivity is measured against the fleet's latest event time rather than the wall clock, so a topic-wide outage raises
no false alerts. Late events are never dropped: one that fills a reporting gap removes that gap from the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.utc import MINUTE, seconds_between
from cartage.plans import layout
from cartage.sources.lake import Lake
from cartage.sources.payloads import decode_events
from cartage.streaming.running import read_archive_stream
from cartage.streaming.spells import Sessionizer, start_hourly_sessions

# A truck is considered silent after more than this many seconds without an event.
MAX_GAP_SECONDS = 5 * MINUTE
# Allowed clock skew. If an event's time is further ahead of the broker's, its arrival time is used instead.
CLOCK_TOLERANCE = MINUTE

_LAST_KNOWN_COLUMNS = ["lat", "lon", "zona", "estado"]
_REPORTING_SESSIONIZER = Sessionizer(
    MAX_GAP_SECONDS, {"n_events": F.sum, "last": F.max}
)


def to_reporting_sessions(events: DataFrame) -> DataFrame:
    """Convert each event with a non-null truck id into a single-event session."""
    is_clock_ahead = seconds_between("recibido_en", "event_time") > CLOCK_TOLERANCE
    corrected_time = F.when(
        is_clock_ahead, F.timestamp_seconds(F.unix_seconds("recibido_en"))
    ).otherwise(F.col("event_time"))
    return events.dropna(subset="id_camion").select(
        "id_camion",
        corrected_time.alias("started"),
        corrected_time.alias("ended"),
        F.lit(1).cast("bigint").alias("n_events"),
        F.struct(corrected_time.alias("time"), *_LAST_KNOWN_COLUMNS).alias("last"),
    )


def start_silences(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each truck's hourly reporting sessions, from which ``read_silences`` finds gaps."""
    return start_hourly_sessions(
        to_reporting_sessions(decode_events(records)),
        _REPORTING_SESSIONIZER,
        lake,
        layout.SILVER_REPORTING_PIECES,
        every,
    )


def read_silences(lake: Lake) -> DataFrame:
    """Return sessions followed by over five minutes of inactivity, with their last known position and status."""
    hourly_sessions = lake.table(layout.SILVER_REPORTING_PIECES).read()
    max_event_time = hourly_sessions.agg(F.max("ended")).scalar()
    closed_sessions = _REPORTING_SESSIONIZER.whole(hourly_sessions).where(
        seconds_between("ended", max_event_time) > MAX_GAP_SECONDS
    )
    bounds = [F.col("started").alias("first_seen"), F.col("ended").alias("last_seen")]
    return closed_sessions.select(
        "id_camion",
        *bounds,
        "n_events",
        *(f"last.{name}" for name in _LAST_KNOWN_COLUMNS),
    )


def live_truck_silences(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topic archive and return when and where each truck stopped reporting."""
    lake = Lake(spark, lake_dir)
    start_silences(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return read_silences(lake)
