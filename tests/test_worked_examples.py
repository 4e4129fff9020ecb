"""Small synthetic test cases with hand-computed expected results."""

import pytest

from cartage import schemas
from cartage.analytics import relief, roads, sales
from cartage.plans import layout, star
from cartage.plans.silver import clean_sales
from cartage.streaming import flows, kpis, monitors, store_sales
from tests.support import (
    parse_utc,
    collect_dicts,
    get_file_mtimes,
    create_df,
    make_topic_records,
    collect_tuples,
    write_raw_table,
)

KM_PER_DEGREE = 111.19492664455873


def report(truck_id: str, time_of_day: str, **fields) -> dict:
    return {"id_camion": truck_id, "timestamp": f"2026-06-30 {time_of_day}", **fields}


def create_clean_sales_df(spark, *records: tuple):
    """Build a cleaned sales DataFrame from (customer, product, quantity, date, channel, amount) tuples."""
    rows = [
        (sale_id, *record[:3], None, None, *record[3:5], "Centro", "GT", record[5])
        for sale_id, record in enumerate(records)
    ]
    return clean_sales(create_df(spark, schemas.SALES, rows))


@pytest.fixture
def deliver(tmp_path):
    def add_records(*reports: dict, part: int = 0) -> str:
        write_raw_table(
            tmp_path / "data",
            "gps_mensajes",
            make_topic_records(*reports, first_offset=1000 * part),
            part,
        )
        return str(tmp_path / "data")

    return add_records


def test_workshop_travel_times_use_fastest_observed_transitions(spark, deliver):
    def make_cell_report(
        truck_id: str, time_of_day: str, x: int, state: str = "ACTIVO"
    ) -> dict:
        return report(
            truck_id, time_of_day, lat=10.001, lon=(x + 0.5) / 128, estado=state
        )

    data_dir = deliver(
        *(
            make_cell_report("slow", "20:00:00", 0),
            make_cell_report("slow", "20:02:00", 1),
            make_cell_report("slow", "20:03:00", 2, "MANTENIMIENTO"),
        ),
        *(
            make_cell_report("fast", "20:00:00", 0),
            make_cell_report("fast", "20:00:40", 1),
        ),
        *(
            make_cell_report("one way", "20:00:00", 2),
            make_cell_report("one way", "20:01:00", 3),
        ),
        *(
            make_cell_report("jumps", "20:00:00", 90),
            make_cell_report("jumps", "20:00:10", 2),
        ),
        *(
            make_cell_report("pauses", "20:00:00", 5),
            make_cell_report("pauses", "20:05:01", 2),
        ),
    )
    routes_df = (
        roads.workshop_travel_times(spark, data_dir)
        .orderBy("cell_x")
        .select("cell_x", "n_seconds", "workshop_x")
    )
    assert collect_tuples(routes_df) == [
        (0, 100, 2),
        (1, 60, 2),
        (2, 0, 2),
        (3, None, None),
        (5, None, None),
        (90, None, None),
    ]


def test_relief_truck_is_nearest_active_truck_with_recent_gps_fix(spark, deliver):
    def make_gps_fix(
        truck_id: str, time_of_day: str, lon: float, state: str = "ACTIVO"
    ) -> dict:
        return report(truck_id, time_of_day, lat=0, lon=lon, estado=state)

    data_dir = deliver(
        *(
            make_gps_fix("stuck", time_of_day, 179.999, "RETRASADO")
            for time_of_day in ("20:05:00", "20:05:01", "20:09:00", "20:20:00")
        ),
        make_gps_fix("stuck", "20:04:59", 179.999),
        make_gps_fix("over the date line", "20:00:00", -179.999),
        *(
            make_gps_fix("since repaired", "20:01:00", 179.999),
            make_gps_fix("since repaired", "20:02:00", 179.999, "EN TALLER"),
        ),
        *(
            make_gps_fix("twin b", "20:03:00", 178.999),
            make_gps_fix("twin a", "20:02:00", 178.999),
        ),
        make_gps_fix("far away", "20:09:00", 9.999),
    )
    result = (
        relief.nearest_relief_truck(spark, data_dir)
        .orderBy("event_time")
        .select("relief_truck", "km", "age_seconds")
    )
    assert collect_tuples(result) == [
        ("over the date line", pytest.approx(0.002 * KM_PER_DEGREE), 300),
        ("twin a", pytest.approx(KM_PER_DEGREE), 181),
        ("far away", pytest.approx(170 * KM_PER_DEGREE), 0),
        (None, None, None),
    ]


def test_relief_search_starts_with_small_radius_in_dense_areas(
    spark, deliver, monkeypatch
):
    def make_parked_report(truck_id: str, bay: float, state: str = "ACTIVO") -> dict:
        return report(truck_id, "20:00:00", lat=0, lon=10 + bay / 10_000, estado=state)

    radii = []
    original_search = relief._nearest_around
    monkeypatch.setattr(
        relief,
        "_nearest_around",
        lambda *args: radii.append(args[-1]) or original_search(*args),
    )
    data_dir = deliver(
        *(make_parked_report(f"bay {bay}", bay) for bay in range(120)),
        make_parked_report("inside", 30.4, "RETRASADO"),
        make_parked_report("outside", 150, "MANTENIMIENTO"),
    )
    result = relief.nearest_relief_truck(spark, data_dir).select(
        "id_camion", "relief_truck"
    )
    assert dict(collect_tuples(result)) == {"inside": "bay 30", "outside": "bay 119"}
    assert radii[0] < 0.1


def test_relief_search_sorts_only_nearest_candidates_per_grid_cell(
    spark, deliver, monkeypatch
):
    def make_parked_report(truck_id: str, bay: int, state: str = "ACTIVO") -> dict:
        return report(
            truck_id, "20:00:00", lat=0, lon=10 + bay / 1_000_000, estado=state
        )

    def search_and_record_count(*args):
        candidates_df = original_search(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    candidate_counts = []
    original_search = relief._nearest_by_cube
    monkeypatch.setattr(relief, "_nearest_by_cube", search_and_record_count)
    parked_reports = [make_parked_report(f"bay {bay}", bay) for bay in range(1, 25)]
    data_dir = deliver(
        *parked_reports,
        make_parked_report("abreast", 1),
        make_parked_report("stuck", 0, "RETRASADO"),
    )
    assert collect_tuples(
        relief.nearest_relief_truck(spark, data_dir).select("relief_truck")
    ) == [("abreast",)]
    assert sum(candidate_counts) <= 4


def test_revenue_bridge_reconciles_month_over_month_change(spark):
    may = [
        (1, 1, "2", "2026-05-03", "WEB", "20"),
        (1, 2, "1", "2026-05-04", "WEB", "7"),
        (1, None, "1", "2026-05-05", "WEB", "4"),
    ]
    june = [
        (1, 1, "3", "2026-06-03", "WEB", "36"),
        (1, 3, "1", "2026-06-04", "WEB", "9"),
        (1, 2, "0", "2026-06-05", "WEB", "1"),
    ]
    rows = collect_tuples(
        sales.revenue_bridge(create_clean_sales_df(spark, *may, *june)).orderBy(
            "month_start"
        )
    )
    assert [row[2:] for row in rows] == [
        (31, 0, 0, 0, 27, 0, 4),
        (46, 31, 10, 6, 9, 7, -3),
    ]


def test_dimension_surrogate_keys_are_stable_across_loads(spark, lake):
    def load(segment: str, *records: tuple) -> list[tuple]:
        facts_df = star.load_star_schema(
            lake,
            create_clean_sales_df(spark, *records),
            create_df(spark, schemas.CUSTOMERS, [(9, segment, "Petén", 1)]),
        )
        return collect_tuples(
            facts_df.orderBy("id_venta").select(
                "customer_key", "channel_key", "date_key"
            )
        )

    assert load(
        "Nuevo", (7, 1, "1", "2026-05-03", "WEB", "1"), (7, 1, "1", None, None, "1")
    ) == [(1, 2, 20260503), (1, 1, 0)]
    assert load("Premium", (3, 1, "1", "2026-06-01", "APP", "1")) == [(3, 3, 20260601)]
    customers_df = (
        lake.table(layout.GOLD_CUSTOMER_DIMENSION)
        .read()
        .select("customer_key", "id_cliente", "segmento")
    )
    assert sorted(collect_tuples(customers_df)) == [
        (1, 7, None),
        (2, 9, "Premium"),
        (3, 3, None),
    ]
    dates_df = (
        lake.table(layout.GOLD_DATE_DIMENSION).read().select("date_key", "anio", "mes")
    )
    assert sorted(collect_tuples(dates_df)) == [
        (0, None, None),
        (20260503, 2026, 5),
        (20260601, 2026, 6),
    ]


def test_late_event_retracts_zone_transition(spark, lake, deliver):
    data_dir = deliver(
        report("a", "20:50:00", zona="SUR", toneladas=1e16),
        report("a", "21:20:00", zona="NORTE"),
    )
    assert collect_tuples(flows.live_zone_transitions(spark, data_dir, lake.root)) == [
        ("SUR", "NORTE", 1, 1, 1800, 1e16)
    ]
    deliver(
        report("a", "20:55:00", zona="SUR", toneladas=0.1),
        report("a", "20:59:00", zona="CENTRO"),
        part=1,
    )
    transitions = collect_tuples(
        flows.live_zone_transitions(spark, data_dir, lake.root)
    )
    assert sorted(transitions) == [
        ("CENTRO", "NORTE", 1, 1, 1260, None),
        ("SUR", "CENTRO", 1, 1, 240, 0.1),
    ]


def test_pre_epoch_event_is_counted_in_first_batch(spark, deliver):
    pre_epoch_report = {
        "id_camion": "a",
        "timestamp": "1969-12-31 18:00:00",
        "arrived": "2026-06-30 20:00:00",
    }
    closed_windows_df = kpis.live_kpis_closed_windows(
        spark,
        deliver(
            pre_epoch_report,
            report("b", "20:00:00"),
            pre_epoch_report | {"arrived": "2026-06-30 21:00:00"},
        ),
    )
    assert collect_tuples(
        closed_windows_df.select("fin_ventana", "eventos_recibidos")
    ) == [(parse_utc("1969-12-31 18:00:30"), 1)]


def test_timed_kpi_log_has_cumulative_snapshot_per_batch(spark, deliver):
    log_df = kpis.live_kpi_timed_log(
        spark,
        deliver(
            *(
                report("a", time_of_day)
                for time_of_day in ("15:00:00", "18:00:00", "21:00:00")
            )
        ),
    )
    snapshots = collect_dicts(
        log_df.groupBy("batch_id", "procesado_en").count().orderBy("procesado_en")
    )
    assert [(row["batch_id"], row["count"]) for row in snapshots] == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_truck_status_appends_only_changed_trucks_until_compaction(
    spark, lake, deliver, monkeypatch
):
    monkeypatch.setattr(monitors, "BATCHES_PER_COMPACTION", 3)
    row_counts = []
    for part, truck_ids in enumerate(["abc", "a", "a"]):
        data_dir = deliver(
            *(report(truck_id, f"20:0{part}:00") for truck_id in truck_ids), part=part
        )
        status_df = monitors.live_truck_status(spark, data_dir, lake.root)
        assert sorted(collect_tuples(status_df.select("id_camion", "n_events"))) == [
            ("a", part + 1),
            ("b", 1),
            ("c", 1),
        ]
        row_counts.append(lake.table(layout.GOLD_TRUCK_STATUS).read().count())
    assert row_counts == [3, 4, 3]


def test_correcting_barcode_entered_as_amount_restores_exact_totals(
    spark, lake, tmp_path
):
    def process_batch(part: int, *amounts: tuple[int, str]) -> list[tuple]:
        lines = [
            f"{sale_id},1,1,1,1,0,2026-07-01,POS,Centro,GT,{amount}"
            for sale_id, amount in amounts
        ]
        write_raw_table(
            tmp_path,
            "ventas_csv",
            [
                (10 * part + index, "a.csv", parse_utc("2026-07-01"), line)
                for index, line in enumerate(lines)
            ],
            part,
        )
        return collect_tuples(
            store_sales.live_store_sales(spark, str(tmp_path), lake.root).select(
                "n_sales", "revenue"
            )
        )

    process_batch(0, (2**30, "10.01"), (2, "7401234567890123"))
    # Corrupt the unchanged sale's partition of the versions table to verify that the next batch does not read it.
    for file in get_file_mtimes(
        f"{lake.root}/{layout.SILVER_SALE_VERSIONS}/part=64"
    ) or pytest.fail("The range is missing."):
        file.write_text("made unreadable for the test")
    assert process_batch(1, (2, "5")) == [(2, 15.01)]
