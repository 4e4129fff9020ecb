"""Streaming jobs that ingest the topic's events, deduplicate them and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.utc import hour_label
from cartage.operators.frames import cached
from cartage.operators.joins import anti_join_large_table
from cartage.plans import layout
from cartage.sources.lake import Lake
from cartage.sources.payloads import EVENT_COLUMNS, decode_events, find_invalid_records
from cartage.streaming.running import read_archive_stream, start


def start_decoding(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends every valid event to a silver table, including duplicate and late events."""
    events = decode_events(records)
    table = lake.table(layout.SILVER_EVENTS).create(events.schema)
    return start(events, lake, layout.SILVER_EVENTS, table.append, every)


def start_quarantine(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends invalid records to a quarantine table, so that none are silently dropped."""
    invalid_records = find_invalid_records(records)
    table = lake.table(layout.QUARANTINE_RECORDS).create(invalid_records.schema)
    return start(invalid_records, lake, layout.QUARANTINE_RECORDS, table.append, every)


def start_deduplication(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each event once, however late a duplicate from a producer retry arrives.

    Tracking every event in the state store would make it grow without bound, so batches are deduplicated against
    the target table instead. Duplicates share an event time, so only the affected hourly partitions are read.
    """
    events = decode_events(records).select(EVENT_COLUMNS)
    table = lake.table(layout.SILVER_UNIQUE_EVENTS, hour_label("event_time")).create(
        events.schema
    )

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_events:
            table.append(
                anti_join_large_table(
                    distinct_events,
                    table.read(table.partitions_of(distinct_events)),
                    EVENT_COLUMNS,
                ),
                batch_id,
            )

    return start(events, lake, layout.SILVER_UNIQUE_EVENTS, append_new_events, every)


def live_events_decode(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decode the archive's JSON payloads into a table of typed events, dropping those without a valid timestamp."""
    lake = Lake(spark, lake_dir)
    start_decoding(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.SILVER_EVENTS).read()


def live_events_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the archive's invalid records, each with its rejection reason."""
    lake = Lake(spark, lake_dir)
    start_quarantine(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.QUARANTINE_RECORDS).read()


def live_event_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the archive's events, removing duplicates caused by producer retries."""
    lake = Lake(spark, lake_dir)
    start_deduplication(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.SILVER_UNIQUE_EVENTS).read()
