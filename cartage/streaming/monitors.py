"""Streaming tables for dispatch: alert rates, truck status and speeds compared with a historical baseline.

Late events are never dropped. State is one small row per truck, or per window and zone, and each
batch rewrites only the hourly partitions that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.exact import mean
from cartage.functions.fleet import is_alert
from cartage.functions.utc import MINUTE, hour_label, hour_of_day, period_start
from cartage.operators.dedup import keep_greatest
from cartage.plans import layout
from cartage.plans.silver import load_readings
from cartage.runtime import get_parallelism, materialize
from cartage.sources.lake import Lake
from cartage.sources.payloads import decode_events
from cartage.streaming.kpis import WINDOW_KEYS, with_window_bounds
from cartage.streaming.running import (
    read_archive_stream,
    start,
    get_window_state_partitions,
    upsert_into,
)

BATCHES_PER_COMPACTION = 30

_STATUS_COLUMNS = ["lat", "lon", "zona", "estado", "velocidad", "toneladas"]


def alert_rates(
    events: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Compute each zone's alert rate and mean speed over sliding windows."""
    rates = events.groupBy(
        F.window("event_time", window_duration, slide_duration), "zona"
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_alert()).alias("alerts"),
        (F.count_if(is_alert()) / F.count("*")).alias("alert_share"),
        mean("velocidad").alias("mean_speed"),
    )
    return with_window_bounds(rates)


def truck_status(events: DataFrame) -> DataFrame:
    """Return each truck's latest status by event time, regardless of arrival order, with event and alert counts."""
    latest_event = F.max(
        F.struct("event_time", "particion", "posicion", *_STATUS_COLUMNS)
    )
    by_truck = events.dropna(subset="id_camion").groupBy("id_camion")
    return by_truck.agg(
        *(latest_event[name].alias(name) for name in ["event_time", *_STATUS_COLUMNS]),
        F.count("*").alias("n_events"),
        F.count_if(is_alert()).alias("alerts"),
    )


def compute_baseline_speeds(readings: DataFrame) -> DataFrame:
    """Compute the mean speed of historical readings by zone and hour of day."""
    valid_readings = readings.dropna(subset=["zona", "fecha_hora"])
    return valid_readings.groupBy("zona", hour_of_day("fecha_hora").alias("hour")).agg(
        mean("velocidad").alias("usual_speed")
    )


def compare_speeds_to_baseline(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare mean and baseline speed per five-minute window and zone, counting events below half the baseline."""
    enriched_events = events.withColumn("hour", hour_of_day("event_time")).join(
        baseline, ["zona", "hour"], "left"
    )
    return enriched_events.groupBy(
        period_start("event_time", 5 * MINUTE).alias("inicio_ventana"), "zona"
    ).agg(
        F.count("*").alias("n_events"),
        mean("velocidad").alias("mean_speed"),
        F.max("usual_speed").alias("usual_speed"),
        F.count_if(F.col("velocidad") < F.col("usual_speed") / 2).alias("n_slow"),
    )


def start_alert_rates(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each zone's alert rate over five-minute windows sliding every minute."""
    return _start_window_upserts(
        alert_rates(decode_events(records)), lake, layout.GOLD_ALERT_RATE, every
    )


def start_truck_status(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks each truck's latest position and status. Read them with ``read_truck_status``.

    Each batch only appends new versions of the updated trucks. Periodic compaction removes the older versions.
    """
    status = truck_status(decode_events(records))
    table = lake.table(layout.GOLD_TRUCK_STATUS).create(status.schema)

    def append_and_compact(updates: DataFrame, batch_id: int) -> None:
        table.append(updates, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.replace(read_truck_status(lake))

    return start(
        status,
        lake,
        layout.GOLD_TRUCK_STATUS,
        append_and_compact,
        every,
        "update",
        get_parallelism(lake.spark),
    )


def read_truck_status(lake: Lake) -> DataFrame:
    """Read the latest row for each truck, which is the version with the highest event count."""
    return keep_greatest(
        lake.table(layout.GOLD_TRUCK_STATUS).read(), ["id_camion"], ["n_events"]
    )


def start_speed_comparison(
    records: DataFrame,
    lake: Lake,
    every: str | None = None,
    readings: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that upserts live and baseline speeds per five-minute window and zone.

    The baseline is computed once at startup from ``readings``, which defaults to the lake's silver telemetry.
    """
    history = (
        lake.table(layout.SILVER_TELEMETRY).read() if readings is None else readings
    )
    comparison = compare_speeds_to_baseline(
        decode_events(records), materialize(compute_baseline_speeds(history))
    )
    return _start_window_upserts(comparison, lake, layout.GOLD_SPEED_COMPARISON, every)


def live_sliding_alert_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topic archive and return each zone's alert rate over five-minute windows sliding every minute."""
    lake = Lake(spark, lake_dir)
    start_alert_rates(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.GOLD_ALERT_RATE).read()


def live_truck_status(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topic archive and return each truck's latest position and status."""
    lake = Lake(spark, lake_dir)
    start_truck_status(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return read_truck_status(lake)


def live_speed_vs_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare the archive's speeds with the historical telemetry baseline for each zone and hour of day."""
    lake = Lake(spark, lake_dir)
    records = read_archive_stream(spark, data_dir)
    readings = load_readings(spark, data_dir)
    start_speed_comparison(records, lake, readings=readings).awaitTermination()
    return lake.table(layout.GOLD_SPEED_COMPARISON).read()


def _start_window_upserts(
    aggregates: DataFrame, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    table = lake.table(name, hour_label("inicio_ventana"), gather=False).create(
        aggregates.schema
    )
    return start(
        aggregates,
        lake,
        name,
        upsert_into(table, WINDOW_KEYS),
        every,
        "update",
        get_window_state_partitions(lake.spark),
    )
