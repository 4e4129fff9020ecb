"""Test detection of truck silences (reporting gaps) using synthetic reports and hand-computed results."""

import pytest

from cartage.streaming.silences import live_truck_silences
from tests.support import collect_dicts, make_topic_records, write_raw_table


def report(truck_id: str, time_of_day: str, **fields) -> dict:
    return {"id_camion": truck_id, "timestamp": f"2026-06-30 {time_of_day}", **fields}


STEADY_REPORTS = [report("steady", f"20:{minute:02d}:00") for minute in range(21)]


@pytest.fixture
def silences_after(spark, lake, tmp_path):
    def process_batch(part: int, *reports: dict) -> list[tuple]:
        write_raw_table(
            tmp_path,
            "gps_mensajes",
            make_topic_records(*reports, first_offset=1000 * part),
            part,
        )
        rows = collect_dicts(live_truck_silences(spark, str(tmp_path), lake.root))
        return sorted(
            (
                row["id_camion"],
                str(row["last_seen"].time()),
                row["n_events"],
                row["zona"],
            )
            for row in rows
        )

    return process_batch


def test_late_event_that_closes_gap_retracts_silence(silences_after):
    intermittent_reports = [
        report("gappy", time_of_day, zona=zone)
        for time_of_day, zone in [
            ("20:05:00", "SUR"),
            ("20:10:00", "NORTE"),
            ("20:15:01", "SUR"),
        ]
    ]
    boundary_reports = [
        report("gone", "20:14:59", zona="CENTRO"),
        report("just in time", "20:15:00"),
    ]
    assert silences_after(
        0, *STEADY_REPORTS, *intermittent_reports, *boundary_reports
    ) == [("gappy", "20:10:00", 2, "NORTE"), ("gone", "20:14:59", 1, "CENTRO")]
    assert silences_after(
        1, report("gappy", "20:12:00", arrived="2026-06-30 23:00:00")
    ) == [("gone", "20:14:59", 1, "CENTRO")]


def test_future_timestamp_does_not_cause_false_silences(silences_after):
    future_report = {
        "id_camion": "ahead",
        "timestamp": "2027-06-30 20:10:00",
        "arrived": "2026-06-30 20:10:00",
    }
    assert silences_after(0, *STEADY_REPORTS[:11], future_report) == []
    assert silences_after(1, *STEADY_REPORTS[11:]) == [("ahead", "20:10:00", 1, None)]
