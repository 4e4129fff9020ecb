"""Batch maintenance jobs for the streaming KPIs: history compaction and backfill from stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.plans import layout
from cartage.plans.silver import load_readings
from cartage.sources.lake import Lake
from cartage.sources.payloads import load_events
from cartage.streaming.kpis import WINDOW_KEYS, compute_fleet_kpis


def get_current_kpis(history: DataFrame) -> DataFrame:
    """Return the latest snapshot per window and zone, with the batches where it first appeared and last changed."""
    columns = history.drop("batch_id", "procesado_en").columns
    latest_snapshot = F.max(
        F.struct("batch_id", *(name for name in columns if name not in WINDOW_KEYS))
    )
    # A window's event count never decreases, so it settled in the earliest snapshot with the maximum count.
    settled_snapshot = F.min(F.struct(-F.col("eventos_recibidos"), "batch_id"))
    latest_kpis = history.groupBy(WINDOW_KEYS).agg(
        *(
            latest_snapshot[name].alias(name)
            for name in columns
            if name not in WINDOW_KEYS
        ),
        F.min("batch_id").alias("first_batch"),
        settled_snapshot["batch_id"].alias("settled_batch"),
        F.count("*").alias("n_snapshots"),
    )
    return latest_kpis.select(*columns, "first_batch", "settled_batch", "n_snapshots")


def compact_history(lake: Lake) -> DataFrame:
    """Rebuild and return the current KPI table from the snapshot history. Safe to run alongside the streaming job."""
    return lake.table(layout.GOLD_KPI_CURRENT).replace(
        get_current_kpis(lake.table(layout.GOLD_KPI_HISTORY).read())
    )


def backfill_kpis(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute KPIs over the union of topic events and stored readings, with exact truck counts."""
    timestamped_readings = readings.dropna(subset="fecha_hora").withColumnRenamed(
        "fecha_hora", "event_time"
    )
    return compute_fleet_kpis(
        events.unionByName(timestamped_readings, allowMissingColumns=True)
    )


def fleet_kpis_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the KPI backfill table from the telemetry and topic archive in ``data_dir``."""
    kpis = backfill_kpis(load_events(spark, data_dir), load_readings(spark, data_dir))
    return Lake(spark, lake_dir).table(layout.GOLD_KPI_BACKFILL).replace(kpis)
