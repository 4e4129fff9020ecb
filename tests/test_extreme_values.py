"""Tests that no job fails on data type boundary values. All rows are synthetic."""

import json
from itertools import product

import pytest

from cartage.catalog import JOBS
from tests.support import parse_utc, write_raw_table

EXTREME_IDS = [-(2**63), 0, 2**63 - 1]
EXTREME_NUMBERS = [
    "0." + "0" * 30 + "1",
    "2147483647",
    "9" * 18,
    "9" * 25,
    "9" * 308,
    "9" * 400,
    "-" + "9" * 400,
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-09-01", "9999-12-01", "9999-12-31"]
EXTREME_ARRIVAL_TIMES = [
    parse_utc("0001-01-02"),
    parse_utc("2026-07-01"),
    parse_utc("9999-12-30"),
]


@pytest.fixture(scope="module")
def compute(spark, tmp_path_factory):
    cases = list(enumerate(product(EXTREME_IDS, EXTREME_NUMBERS, EXTREME_DATES)))
    sales = [
        (key ^ index, key, EXTREME_IDS[index % 3], *[number] * 3, day, *"abc", number)
        for index, (key, number, day) in cases
    ]
    readings = [
        (str(key ^ index), *"abc", *[number] * 3, f"{day} 23:59:59")
        for index, (key, number, day) in cases
    ]

    def build_payload(index: int, number: str, day: str) -> str:
        fields = {
            "id_camion": "a",
            "timestamp": f"{day} 23:59:{index % 60:02d}",
            "lat": 90,
            "lon": 180 * (-1) ** index,
        }
        fields |= {
            "estado": ["ACTIVO", "RETRASADO", "MANTENIMIENTO"][index % 3],
            "tiempo_viaje_minutos": 2**31 - 1,
        }
        return f'{json.dumps(fields)[:-1]}, "velocidad": {number}, "toneladas": {number}, "capacidad_patio": {number}}}'

    def build_document(event_id: int) -> str:
        return f"<telemetria><evento><id_evento>{event_id}</id_evento><id_camion/></evento></telemetria>"

    arrivals = list(zip(EXTREME_IDS, EXTREME_ARRIVAL_TIMES, strict=True))
    tables = {
        "ventas": sales,
        "clientes": [
            (EXTREME_IDS[0], "Premium", "a", -(2**31)),
            (EXTREME_IDS[2], "Regular", "a", 2**31 - 1),
        ],
        "gps_camiones": readings,
        "gps_mensajes": [
            (
                key ^ index,
                key,
                EXTREME_ARRIVAL_TIMES[index % 3],
                build_payload(index, *rest),
            )
            for index, (key, *rest) in cases
        ],
        "ventas_csv": [
            (sale[0], "a", EXTREME_ARRIVAL_TIMES[0], ",".join(map(str, sale)))
            for sale in sales
        ],
        "clientes_json": [
            (key, time, json.dumps({"id_cliente": 0, "ciudad": str(key)}))
            for key, time in arrivals
        ],
        "gps_xml": [(key, time, build_document(key // 2)) for key, time in arrivals],
    }
    data_dir = tmp_path_factory.mktemp("extreme")
    for name, rows in tables.items():
        write_raw_table(data_dir, name, rows)
    return lambda job: JOBS[job](spark, str(data_dir)).toArrow()


@pytest.mark.parametrize("job", JOBS)
def test_job_completes_on_extreme_values(job, outcome):
    assert outcome.num_columns > 0
