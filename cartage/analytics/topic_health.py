"""Health reports for the truck topic: event lateness and missing offsets.

Both reports need an ordering over the whole topic or a whole topic partition, so they split it into segments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.utc import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    seconds_between,
)
from cartage.operators.sequences import Sequences
from cartage.runtime import materialize
from cartage.sources.payloads import RECORD_COLUMNS, load_events
from cartage.sources.tables import read_table

# Offsets are unique within a topic partition, so a segment holds at most 2^14 records.
_OFFSET_BITS_PER_SEGMENT = 14
# Each arrival segment covers this many seconds of broker ingestion time.
_SECONDS_PER_SEGMENT = 10


def lateness_by_hour(events: DataFrame) -> DataFrame:
    """Summarize how far events lag behind the maximum event time seen so far, per arrival hour and zone.

    Events with the same arrival time are ordered by event time, so they never count as late relative to each other.
    """
    arrivals = materialize(
        events.select("recibido_en", "event_time", "posicion", "zona")
    )
    segment_id = period_number("recibido_en", _SECONDS_PER_SEGMENT)
    ordered = Sequences.cut_at(
        arrivals, [], ["recibido_en", "event_time", "posicion"], segment_id
    )
    lag = seconds_between("event_time", "newest")
    with_max_event_time = ordered.with_running_maxima(newest=F.col("event_time")).rows()
    return with_max_event_time.groupBy(
        period_start("recibido_en", HOUR).alias("arrival_hour"), "zona"
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(lag > 0).alias("out_of_order"),
        F.count_if(lag > MINUTE).alias("beyond_minute"),
        F.count_if(lag > 10 * MINUTE).alias("beyond_ten_minutes"),
        F.max(lag).alias("max_lag_seconds"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the arrival times of the records on either side."""
    segment_id = F.shiftright("posicion", _OFFSET_BITS_PER_SEGMENT)
    offsets = Sequences.cut_at(
        records.select(RECORD_COLUMNS), ["particion"], ["posicion"], segment_id
    )
    n_missing = F.col("posicion") - F.col("previous.posicion") - 1
    records_after_gaps = (
        offsets.with_previous("recibido_en").rows().where(n_missing > 0)
    )
    return records_after_gaps.select(
        "particion",
        (F.col("previous.posicion") + 1).alias("first_missing"),
        (F.col("posicion") - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
        F.col("previous.recibido_en").alias("received_before"),
        F.col("recibido_en").alias("received_after"),
    )


def event_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness to show what the streaming job's one-minute watermark would drop."""
    return lateness_by_hour(load_events(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets missing from the topic, which the streaming jobs skip silently."""
    return offset_gaps(read_table(spark, data_dir, "gps_mensajes"))
