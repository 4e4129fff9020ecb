"""Fleet KPIs per window and zone, and the streaming jobs that publish them.

``start_snapshots`` never drops events and includes all windows in every snapshot, so its state and history grow
without bound. Use ``start_closed_windows`` for long-running jobs: it writes each window once and evicts its
state, at the cost of dropping events that arrive more than a minute late.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.exact import rounded_mean, rounded_total
from cartage.functions.fleet import is_alert
from cartage.functions.utc import DAY, add_seconds
from cartage.operators.dedup import keep_greatest
from cartage.operators.ranking import top_n
from cartage.plans import layout
from cartage.runtime import new_scratch_path
from cartage.sources.extracts import write_extract
from cartage.sources.lake import Lake
from cartage.sources.payloads import decode_events
from cartage.sources.tables import read_table
from cartage.streaming.running import (
    read_archive_stream,
    replay,
    start,
    get_window_state_partitions,
)

# Window duration, watermark delay for closed windows, and trigger interval of the snapshot job.
WINDOW = "30 seconds"
ALLOWED_LATENESS = "1 minute"
SNAPSHOT_INTERVAL = "10 seconds"
BOARD_ROWS = 50

WINDOW_KEYS = ["inicio_ventana", "zona"]
# Spark's watermark starts at 1970 and would drop earlier events, so event times are shifted forward by whole days.
_WATERMARK_SHIFT = 720_000 * DAY


def compute_fleet_kpis(events: DataFrame, window_duration: str = WINDOW) -> DataFrame:
    """Aggregate truck, event and alert counts, total load, and mean speed, yard capacity and trip time.

    Returns one row per window and zone. The distinct truck count is exact for batch input. Streaming input uses
    a bounded-size HyperLogLog sketch, which is nearly exact up to a few hundred trucks and within about 2% beyond.
    """
    # Hash the id because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.col("id_camion").isNotNull(), F.xxhash64("id_camion"))
    )
    truck_count = (
        F.hll_sketch_estimate(sketch)
        if events.isStreaming
        else F.count_distinct("id_camion")
    )
    kpis = events.groupBy(F.window("event_time", window_duration), "zona").agg(
        truck_count.alias("camiones_activos"),
        rounded_total("toneladas").alias("toneladas_transportadas"),
        rounded_mean("velocidad").alias("velocidad_promedio"),
        rounded_mean("capacidad_patio").alias("capacidad_patio_promedio"),
        rounded_mean("tiempo_viaje_minutos").alias("tiempo_promedio_viaje"),
        F.count("*").alias("eventos_recibidos"),
        F.count_if(is_alert()).alias("alertas_retraso"),
    )
    return with_window_bounds(kpis)


def with_window_bounds(windowed: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``inicio_ventana`` (inclusive) and ``fin_ventana`` (exclusive)."""
    bounds = [
        F.col("window.start").alias("inicio_ventana"),
        F.col("window.end").alias("fin_ventana"),
    ]
    return windowed.select(*bounds, *windowed.drop("window").columns)


def build_dispatch_board(kpis: DataFrame, max_rows: int = BOARD_ROWS) -> DataFrame:
    """Return the top KPI rows for the dispatch board, ranked in ``rank_no`` with the latest window first."""
    return top_n(kpis, _newest_first(), max_rows)


def snapshot_path(export_dir: str, batch_id: int) -> str:
    """Return the path of a snapshot's CSV file."""
    return f"{export_dir}/streaming_kpis/batch_{batch_id:08d}.csv"


def start_snapshots(
    records: DataFrame,
    lake: Lake,
    export_dir: str,
    every: str | None = SNAPSHOT_INTERVAL,
    on_snapshot: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a query that writes a complete KPI snapshot to the gold history and a CSV extract after each batch.

    Each snapshot includes its ``batch_id`` and ``procesado_en``. A retried batch overwrites its earlier output
    in both sinks. An empty snapshot writes no rows and no file.
    """

    def with_batch_metadata(snapshot: DataFrame, batch_id: int) -> DataFrame:
        return snapshot.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "procesado_en": F.current_timestamp(),
            }
        )

    kpis = compute_fleet_kpis(decode_events(records))
    history = lake.table(
        layout.GOLD_KPI_HISTORY, F.col("batch_id").cast("string"), gather=False
    )
    history.create(with_batch_metadata(kpis, 0).schema)

    def publish_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        history.replace_partitions(
            with_batch_metadata(snapshot, batch_id), [str(batch_id)], batch_id
        )
        if history.partitions(among=[str(batch_id)]):
            stored_snapshot = history.read([str(batch_id)])
            write_extract(
                stored_snapshot, _newest_first(), snapshot_path(export_dir, batch_id)
            )
            if on_snapshot:
                on_snapshot(stored_snapshot)

    return start(
        kpis,
        lake,
        layout.GOLD_KPI_HISTORY,
        publish_snapshot,
        every,
        "complete",
        get_window_state_partitions(lake.spark),
    )


def read_latest_snapshot(lake: Lake) -> DataFrame:
    """Read the latest KPI snapshot. Summing the whole history instead would count each window once per snapshot."""
    history = lake.table(layout.GOLD_KPI_HISTORY)
    return history.read([str(history.last_batch())]).drop("batch_id", "procesado_en")


def start_board(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that refreshes the dispatch board table after each batch.

    A window evicted from the board never re-enters it, so only the current board and the updated windows are needed.
    Deduplication keeps the version of each window with the highest event count, which is the latest.
    """
    kpis = compute_fleet_kpis(decode_events(records))
    board = lake.table(layout.GOLD_KPI_BOARD).create(build_dispatch_board(kpis).schema)

    def refresh_board(updates: DataFrame, _batch_id: int) -> None:
        versions = updates.unionByName(board.read().drop("rank_no"))
        board.replace(
            build_dispatch_board(
                keep_greatest(versions, WINDOW_KEYS, ["eventos_recibidos"])
            )
        )

    return start(
        kpis,
        lake,
        layout.GOLD_KPI_BOARD,
        refresh_board,
        every,
        "update",
        get_window_state_partitions(lake.spark),
    )


def start_closed_windows(
    records: DataFrame,
    lake: Lake,
    every: str | None = None,
    lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window once the watermark, delayed by ``lateness``, passes its end. Later arrivals are dropped."""
    shifted_events = decode_events(records).withColumn(
        "event_time", add_seconds("event_time", _WATERMARK_SHIFT)
    )
    restored_bounds = {
        name: add_seconds(name, -_WATERMARK_SHIFT)
        for name in ("inicio_ventana", "fin_ventana")
    }
    kpis = compute_fleet_kpis(
        shifted_events.withWatermark("event_time", lateness)
    ).withColumns(restored_bounds)
    table = lake.table(layout.GOLD_KPI_CLOSED).create(kpis.schema)
    return start(
        kpis,
        lake,
        layout.GOLD_KPI_CLOSED,
        table.append,
        every,
        "append",
        get_window_state_partitions(lake.spark),
    )


def live_fleet_kpis(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compute fleet KPIs per 30-second window and zone from the topic archive, and return the latest snapshot."""
    lake = Lake(spark, lake_dir)
    export_dir = export_dir or new_scratch_path(spark, "export")
    start_snapshots(
        read_archive_stream(spark, data_dir), lake, export_dir, every=None
    ).awaitTermination()
    return read_latest_snapshot(lake)


def live_kpi_timed_log(
    spark: SparkSession, data_dir: str, every: str = "500 milliseconds"
) -> DataFrame:
    """Replay the archive faster than real time with a processing-time trigger, and return the KPI snapshot history."""
    return _replay_kpi_history(Lake(spark), data_dir, every=every)


def live_kpi_history_restart(
    spark: SparkSession, data_dir: str, empty_lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the snapshot history from the archive, three hours per batch, restarting after the first batch."""
    return _replay_kpi_history(Lake(spark, empty_lake_dir), data_dir, restart_after=1)


def live_kpi_board(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topic archive into the dispatch board of the 50 latest KPI rows, and return the board."""
    lake = Lake(spark, lake_dir)
    start_board(read_archive_stream(spark, data_dir), lake).awaitTermination()
    return lake.table(layout.GOLD_KPI_BOARD).read()


def live_kpis_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive, three hours per batch, writing each KPI window once when it closes."""
    lake = Lake(spark)
    replay(
        read_table(spark, data_dir, "gps_mensajes"),
        lambda stream, every: start_closed_windows(stream, lake, every),
    )
    return lake.table(layout.GOLD_KPI_CLOSED).read()


def _replay_kpi_history(lake: Lake, data_dir: str, **replay_options) -> DataFrame:
    records = read_table(lake.spark, data_dir, "gps_mensajes")
    export_dir = new_scratch_path(lake.spark, "export")
    replay(
        records,
        lambda stream, every: start_snapshots(stream, lake, export_dir, every),
        **replay_options,
    )
    return lake.table(layout.GOLD_KPI_HISTORY).read()


def _newest_first() -> list[Column]:
    return [F.desc("inicio_ventana"), F.asc("zona")]
