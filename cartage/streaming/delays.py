"""Streaming jobs that sessionize delay alerts into episodes and detect recoveries from delays.

An event that arrives hours late can still change either result. Session windows and stream-stream joins would
need unbounded state to handle that. These jobs keep their state in tables partitioned by hour instead, and
each micro-batch reprocesses only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.fleet import ACTIVE, DELAYED, is_alert
from cartage.functions.utc import (
    HOUR,
    hour_label,
    period_number,
    period_start,
    add_seconds,
    seconds_between,
)
from cartage.operators.frames import cached
from cartage.plans import layout
from cartage.sources.lake import Lake
from cartage.sources.payloads import decode_events
from cartage.streaming.running import read_archive_stream, start
from cartage.streaming.spells import Sessionizer, start_hourly_sessions

# Alerts at most this many seconds apart belong to the same episode.
EPISODE_GAP_SECONDS = 120
# A delayed truck counts as recovered if it reports as active within this many seconds.
MAX_RECOVERY_SECONDS = 600

_EPISODE_SESSIONIZER = Sessionizer(
    EPISODE_GAP_SECONDS, {"alerts": F.sum, "min_speed": F.min}
)


def to_alert_episodes(events: DataFrame) -> DataFrame:
    """Convert each alert with a non-null truck ID into a single-alert episode."""
    return events.where(F.col("id_camion").isNotNull() & is_alert()).select(
        "id_camion",
        F.col("event_time").alias("started"),
        F.col("event_time").alias("ended"),
        F.lit(1).cast("bigint").alias("alerts"),
        F.col("velocidad").alias("min_speed"),
    )


def start_episodes(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains hourly episode fragments. Use ``read_episodes`` to merge them."""
    return start_hourly_sessions(
        to_alert_episodes(decode_events(records)),
        _EPISODE_SESSIONIZER,
        lake,
        layout.SILVER_EPISODE_PIECES,
        every,
    )


def read_episodes(lake: Lake) -> DataFrame:
    """Return each truck's episodes, including open ones, with their time range, alert count and minimum speed."""
    return _EPISODE_SESSIONIZER.whole(lake.table(layout.SILVER_EPISODE_PIECES).read())


def filter_state_reports(events: DataFrame) -> DataFrame:
    """Return the events with a non-null truck ID and a delayed or active state."""
    reports = events.where(
        F.col("id_camion").isNotNull() & F.col("estado").isin(DELAYED, ACTIVE)
    )
    return reports.select(
        "particion", "posicion", "id_camion", "zona", "event_time", "estado"
    )


def find_recoveries(reports: DataFrame) -> DataFrame:
    """Match each delay report to the truck's next active report within ``MAX_RECOVERY_SECONDS``.

    Unmatched delays are dropped. Reports are aggregated per truck and second, then searched with a window
    partitioned by truck and hour; the first minutes of each hour are also included in the previous hour.
    This avoids a range join between delays and recoveries.
    """
    state = F.col("estado")
    states_per_second = reports.groupBy("id_camion", "event_time").agg(
        F.bool_or(state == DELAYED).alias("delayed"),
        F.bool_or(state == ACTIVE).alias("active"),
    )
    event_hour = period_number("event_time", HOUR)
    hour_buckets = F.array_distinct(
        F.array(
            event_hour,
            period_number(add_seconds("event_time", -MAX_RECOVERY_SECONDS), HOUR),
        )
    )
    descending_window = Window.partitionBy("id_camion", "hour").orderBy(
        F.desc("event_time")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_active_time = F.min(F.when(F.col("active"), F.col("event_time"))).over(
        lookahead_window
    )
    recoveries = (
        states_per_second.withColumn("hour", F.explode(hour_buckets))
        .withColumn("recovered_at", next_active_time)
        .withColumn("n_seconds", seconds_between("event_time", "recovered_at"))
        .where(
            F.col("delayed")
            & (F.col("hour") == event_hour)
            & (F.col("n_seconds") <= MAX_RECOVERY_SECONDS)
        )
    )
    matched_delays = reports.where(state == DELAYED).join(
        recoveries, ["id_camion", "event_time"]
    )
    delayed_at = F.col("event_time").alias("delayed_at")
    return matched_delays.select(
        "particion",
        "posicion",
        "id_camion",
        "zona",
        delayed_at,
        "recovered_at",
        "n_seconds",
    )


def start_recoveries(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains a table of delays resolved within ten minutes.

    A late report can add a row or make a recovery earlier, but never removes one. It affects only its own
    truck, within its own and the adjacent ten-minute buckets, so only those buckets are recomputed.
    """
    reports = filter_state_reports(decode_events(records))
    reports_table = lake.table(
        layout.SILVER_STATE_REPORTS, hour_label("event_time")
    ).create(reports.schema)
    recoveries_table = lake.table(
        layout.GOLD_RECOVERIES, hour_label("delayed_at")
    ).create(find_recoveries(reports_table.read([])).schema)
    bucket_start = period_start("event_time", MAX_RECOVERY_SECONDS)
    surrounding_buckets = F.array(
        add_seconds(bucket_start, -MAX_RECOVERY_SECONDS),
        bucket_start,
        add_seconds(bucket_start, MAX_RECOVERY_SECONDS),
    )

    def upsert_recoveries(batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = batch_df.select(
            "id_camion", F.explode(surrounding_buckets).alias("slot")
        ).distinct()
        with cached(batch_df), cached(affected_buckets):
            reports_table.append(batch_df, batch_id)
            candidate_reports = reports_table.read(
                reports_table.partitions_of(
                    affected_buckets.withColumnRenamed("slot", "event_time")
                )
            )
            affected_reports = candidate_reports.withColumn("slot", bucket_start).join(
                affected_buckets, ["id_camion", "slot"], "left_semi"
            )
            with cached(find_recoveries(affected_reports)) as recoveries:
                recoveries_table.upsert(recoveries, ["id_camion", "delayed_at"])

    return start(reports, lake, layout.GOLD_RECOVERIES, upsert_recoveries, every)


def live_delay_episodes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize the archive's delay alerts into episodes, so that dispatch sees one incident instead of many alerts."""
    lake = Lake(spark, lake_dir)
    start_episodes(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return read_episodes(lake)


def live_delay_recovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match each delay in the archive to the truck's next active report, if it occurs within ten minutes."""
    lake = Lake(spark, lake_dir)
    start_recoveries(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.GOLD_RECOVERIES).read()
