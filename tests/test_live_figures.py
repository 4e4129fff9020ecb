"""Tests for streaming fleet KPIs: snapshots, CSV exports, late events, state and approximate truck counts."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartage.plans import layout
from cartage.sources.payloads import encode_events
from cartage.sources.topic import FolderTopic
from cartage.streaming import kpis
from cartage.streaming.kpi_upkeep import compact_history
from tests.support import parse_utc, collect_dicts, delete_last_commit, collect_tuples


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


def publish_messages(topic: FolderTopic, *event_times: str) -> None:
    """Write a file of synthetic messages to the topic, with the given event times on a fixed date."""
    path = Path(topic.folder, f"{len(list(Path(topic.folder).iterdir()))}.txt")
    messages = [
        {"id_camion": "CAM-1", "timestamp": f"2026-06-30 {event_time}"}
        for event_time in event_times
    ]
    path.write_text("\n".join(map(json.dumps, messages)))


def parse_window_time(time_of_day: str):
    return parse_utc(f"2026-06-30 {time_of_day}")


def test_snapshots_are_written_exactly_once_to_history_and_csv(
    spark, topic, lake, tmp_path
):
    def run_query() -> None:
        kpis.start_snapshots(
            topic.stream(spark), lake, str(tmp_path), every=None
        ).awaitTermination()

    for event_times in [
        ["no time"],
        ["20:00:29", "22:00:00"],
        ["20:00:00", "20:00:30"],
    ]:
        publish_messages(topic, *event_times)
        run_query()
    delete_last_commit(lake.root)
    run_query()

    history_df = lake.table(layout.GOLD_KPI_HISTORY).read()
    assert sorted(
        collect_tuples(
            history_df.select("batch_id", "inicio_ventana", "eventos_recibidos")
        )
    ) == [
        (1, parse_window_time("20:00:00"), 1),
        (1, parse_window_time("22:00:00"), 1),
        (2, parse_window_time("20:00:00"), 2),
        (2, parse_window_time("20:00:30"), 1),
        (2, parse_window_time("22:00:00"), 1),
    ]
    assert (
        history_df.select("batch_id", "procesado_en").dropna().distinct().count() == 2
    )

    files = sorted(tmp_path.glob("streaming_kpis/*.csv"))
    assert files == [
        Path(kpis.snapshot_path(str(tmp_path), batch_id)) for batch_id in (1, 2)
    ]
    window_starts = [
        row["inicio_ventana"]
        for row in csv.DictReader(files[1].read_text().splitlines())
    ]
    assert window_starts == [
        "2026-06-30 22:00:00",
        "2026-06-30 20:00:30",
        "2026-06-30 20:00:00",
    ]

    compacted_columns = [
        "inicio_ventana",
        "eventos_recibidos",
        "first_batch",
        "settled_batch",
        "n_snapshots",
    ]
    assert sorted(collect_tuples(compact_history(lake).select(compacted_columns))) == [
        (parse_window_time("20:00:00"), 2, 1, 2, 2),
        (parse_window_time("20:00:30"), 1, 2, 2, 1),
        (parse_window_time("22:00:00"), 1, 1, 1, 2),
    ]


def test_running_query_invokes_callback_for_each_snapshot(spark, topic, lake, tmp_path):
    row_counts = []
    query = kpis.start_snapshots(
        topic.stream(spark),
        lake,
        str(tmp_path),
        "100 milliseconds",
        lambda df: row_counts.append(df.count()),
    )
    try:
        for event_time in ["20:00:00", "20:01:00"]:
            publish_messages(topic, event_time)
            query.processAllAvailable()
    finally:
        query.stop()
    assert row_counts == [1, 2]


def test_one_minute_watermark_closes_windows_and_evicts_state(spark, topic, lake):
    def process_events(*event_times: str) -> tuple[list[tuple], int]:
        publish_messages(topic, *event_times)
        query = kpis.start_closed_windows(topic.stream(spark), lake)
        query.awaitTermination()
        closed_df = (
            lake.table(layout.GOLD_KPI_CLOSED)
            .read()
            .select("inicio_ventana", "eventos_recibidos")
        )
        return (
            sorted(collect_tuples(closed_df)),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert process_events("20:00:00", "20:01:29") == ([], 2)
    assert process_events("20:00:01", "20:01:30") == (
        [(parse_window_time("20:00:00"), 2)],
        2,
    )
    expected_windows = [
        (parse_window_time("20:00:00"), 2),
        (parse_window_time("20:00:30"), 1),
        (parse_window_time("20:01:00"), 1),
        (parse_window_time("20:01:30"), 1),
    ]
    assert process_events("20:00:02", "19:00:00", "20:00:30", "21:00:00") == (
        expected_windows,
        1,
    )


def test_window_state_uses_few_shuffle_partitions(spark, topic, lake, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    publish_messages(topic, "20:00:00")
    query = kpis.start_closed_windows(topic.stream(spark), lake)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions < 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_approx_truck_count_is_within_tolerance_for_small_and_large_windows(
    spark, topic, lake, tmp_path
):
    window_index = F.floor(F.log2("id"))
    event_time = F.timestamp_seconds(30 * window_index).alias("event_time")
    topic.publish(
        encode_events(
            spark.range(1, 2**16).select(
                F.concat(F.lit("CAM-"), "id").alias("id_camion"), event_time
            )
        )
    )
    kpis.start_snapshots(
        topic.stream(spark), lake, str(tmp_path), every=None
    ).awaitTermination()
    windows = collect_dicts(kpis.read_latest_snapshot(lake))
    assert len(windows) == 16
    for row in windows:
        assert row["camiones_activos"] == pytest.approx(
            row["eventos_recibidos"], rel=0.05
        )
