"""Generators for small raw tables that cover edge cases and malformed input.

All data is synthetic, including the corrupt lines, payloads and documents. Keys are skewed: one sale id,
one customer, one reading id and one truck each account for about a third of their table.
"""

import datetime
import json
from collections.abc import Sequence
from random import Random
from xml.sax.saxutils import escape

from cartage import schemas

_BASE_TIME = datetime.datetime(2026, 6, 30, 20)
_LARGE_ID = 5_000_000_000

_EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/D",
    "12,5",
    "10%",
    " 3 ",
    "1.5",
    "-2.7",
    "+4",
    "-0.0",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "7\n",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/12/2025",
    "2026-02-30",
    " 2026-01-02 ",
    "1970-01-01",
    "2026-01-02T10:00",
    "2026-1-2",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "2026-06-30 20",
    "2026-06-30T21:00:00",
    " 2026-06-30 22:00:00 ",
    "2026-06-31 00:00:00",
]
_EDGE_CASE_TEXT = [
    'a,"b"\\',
    "two\nlines",
    "A&B<C",
    "Petén",
    "Pete\u0301n",
    "\U0001f69a",
    "\uffee",
]
_EDGE_CASE_CODES = [None, "", " web ", "Web", *_EDGE_CASE_TEXT]
_DAYS = [
    "2025-11-30",
    "2025-12-31",
    "2026-01-01",
    "2026-01-07",
    "2026-01-08",
    "2026-01-30",
    "2026-03-01",
    "2026-06-30",
]
_STATES = ["ACTIVO", "ACTIVO", "ACTIVO", "RETRASADO", "RETRASADO"]
_INVALID_JSON_RECORDS = [
    "",
    "  ",
    "null",
    "[]",
    "7",
    '"text"',
    "plain",
    "{",
    "{}",
    '{"id_cliente": 3',
    '[{"id_cliente": 3}]',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every raw table. The output is deterministic for a given seed."""
    rng = Random(seed)
    return {
        "ventas": _add_duplicates(rng, [_make_sale(rng) for _ in range(900)]),
        "clientes": _add_duplicates(rng, [_make_customer(rng) for _ in range(40)]),
        "gps_camiones": _add_duplicates(rng, [_make_reading(rng) for _ in range(500)]),
        "gps_mensajes": _make_topic_records(rng),
        "ventas_csv": _make_sales_lines(rng),
        "clientes_json": _make_customer_lines(rng),
        "gps_xml": _make_documents(rng),
    }


def _maybe_edge_case(rng: Random, default, edge_cases: Sequence):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _pick_skewed(rng: Random, hot_key, other_key):
    return hot_key if rng.random() < 1 / 3 else other_key


def _add_duplicates(rng: Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _seconds(count: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=count)


def _make_sale(rng: Random) -> tuple:
    quantity = rng.randint(1, 4)
    price = rng.choice([0.05, 1.005, 10, 33.35])
    discount = rng.choice([0, 0.1, 0.15])
    amount = round(quantity * price * (1 - discount), 2) + rng.choice(
        [0, 0, 0, 0.005, 0.01, -0.01, 0.02]
    )
    return (
        _pick_skewed(rng, rng.choice([None, 7]), _LARGE_ID + rng.randrange(1500)),
        _maybe_edge_case(
            rng, _pick_skewed(rng, 1, _LARGE_ID + rng.randrange(25)), [None, -3, 0]
        ),
        _maybe_edge_case(rng, rng.randrange(9), [None, -1, _LARGE_ID]),
        _maybe_edge_case(rng, str(quantity), [*_EDGE_CASE_NUMBERS, "2147483648"]),
        _maybe_edge_case(rng, str(price), _EDGE_CASE_NUMBERS),
        _maybe_edge_case(rng, str(discount), _EDGE_CASE_NUMBERS),
        _maybe_edge_case(rng, rng.choice(_DAYS), _EDGE_CASE_DATES),
        _maybe_edge_case(rng, rng.choice(["POS", "WEB"]), _EDGE_CASE_CODES),
        _maybe_edge_case(rng, "Tienda-1", _EDGE_CASE_CODES),
        _maybe_edge_case(rng, "Guatemala", _EDGE_CASE_CODES),
        _maybe_edge_case(rng, f"{amount:.3f}", _EDGE_CASE_NUMBERS),
    )


def _make_customer(rng: Random) -> tuple:
    return (
        _maybe_edge_case(
            rng, _pick_skewed(rng, 1, _LARGE_ID + rng.randrange(5, 35)), [None]
        ),
        rng.choice(["Premium", "Regular", None, rng.choice(_EDGE_CASE_CODES)]),
        rng.choice(["Escuintla", "Escuintla", None, rng.choice(_EDGE_CASE_CODES)]),
        rng.choice([None, -1, 12, 999]),
    )


def _make_reading(rng: Random) -> tuple:
    # Timestamps fall within a second of hour boundaries, on both sides of midnight, with a few after a long gap.
    hours = _maybe_edge_case(rng, rng.randrange(8), [40, 41, 100])
    reading_time = _BASE_TIME + _seconds(3600 * hours + rng.choice([-1, 0, 0, 1]))
    return (
        _maybe_edge_case(
            rng,
            _pick_skewed(rng, "7", str(rng.randrange(2000))),
            ["07", "9" * 20, *_EDGE_CASE_NUMBERS],
        ),
        _maybe_edge_case(
            rng,
            _pick_skewed(rng, "CAM-0", f"CAM-{rng.randrange(1, 20)}"),
            [None, "", "cam-0"],
        ),
        _maybe_edge_case(rng, rng.choice(["NORTE", "SUR", "CENTRO"]), _EDGE_CASE_CODES),
        _maybe_edge_case(
            rng, rng.choice(_STATES), ["MANTENIMIENTO", "retrasado", *_EDGE_CASE_CODES]
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["19.99", "20", "45.125", "80.5"]),
            ["-1", "999.9", *_EDGE_CASE_NUMBERS],
        ),
        _maybe_edge_case(rng, rng.choice(["1.005", "2.675", "12"]), _EDGE_CASE_NUMBERS),
        _maybe_edge_case(rng, str(rng.randint(40, 100)), _EDGE_CASE_NUMBERS),
        _maybe_edge_case(
            rng, str(reading_time), [*_EDGE_CASE_TIMES, "1969-12-31 23:59:59"]
        ),
    )


def _make_topic_records(rng: Random) -> list[tuple]:
    messages = []
    for device in range(9):
        event_time = _BASE_TIME + _seconds(1500 * device)
        lat = -0.01
        lon = -0.02 + device / 100
        for _ in range(90):
            event_time += _seconds(
                _maybe_edge_case(
                    rng,
                    rng.choice([0, 30, 60, 120]),
                    [1, 121, 300, 301, 600, 601, 3700],
                )
            )
            lat = lat + rng.choice([-0.004, 0, 0.004])
            lon = lon + rng.choice([-0.004, 0, 0.004])
            payload = _make_payload(
                rng,
                f"CAM-{max(device - 2, 0)}",
                event_time,
                round(lat, 4),
                round(lon, 4),
            )
            for _ in range(_maybe_edge_case(rng, 1, [2])):
                delay = _maybe_edge_case(
                    rng, rng.choice([0, 0, 0.5]), [-5, 60, 61, 601, 11_000]
                )
                messages.append((event_time + _seconds(delay), payload))
    messages += [
        (_BASE_TIME, text)
        for text in [
            None,
            *_INVALID_JSON_RECORDS,
            f'{{"timestamp": "{_BASE_TIME}"}} and more',
        ]
    ]

    offsets, records = [16_300, _LARGE_ID, 0], []
    for arrival_time, payload in sorted(messages, key=lambda message: message[0]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += _maybe_edge_case(rng, 1, [1, 2, 3, 40_000])
        records.append((offsets[partition], partition, arrival_time, payload))
    return records


def _make_payload(
    rng: Random, truck_id: str, event_time: datetime.datetime, lat: float, lon: float
) -> str:
    lat, lon = _maybe_edge_case(
        rng,
        (lat, lon),
        [(0, 0), (0, lon), (91, lon), (lat, None), (14.5, -90.5), ("8.1", lon)],
    )
    fields = {
        "id_camion": _maybe_edge_case(rng, truck_id, [None, "", truck_id]),
        "timestamp": _maybe_edge_case(
            rng, str(event_time), [*_EDGE_CASE_TIMES, "2000-01-01 00:00:00", 1782849600]
        ),
        "lat": lat,
        "lon": lon,
        "zona": _maybe_edge_case(rng, rng.choice(["NORTE", "SUR"]), _EDGE_CASE_CODES),
        "estado": _maybe_edge_case(
            rng, rng.choice(_STATES), ["MANTENIMIENTO", "retrasado", None, "ACTIVO "]
        ),
        "velocidad": _maybe_edge_case(
            rng,
            rng.choice([19.99, 20, 45.125, 80.5]),
            [None, "fast", "12.5", True, [1]],
        ),
        "toneladas": _maybe_edge_case(
            rng, rng.choice([1.005, 2.675, 12]), [None, {"kg": 5}]
        ),
        "capacidad_patio": _maybe_edge_case(
            rng, rng.randint(40, 100), [None, 55.5, 55.0, "55", 2**31]
        ),
        "tiempo_viaje_minutos": rng.choice([None, None, 7, 8]),
        "firmware": {"timestamp": "unknown"},
    }
    included_fields = [
        field for field in fields.items() if field[1] is not None or rng.random() < 0.5
    ]
    rng.shuffle(included_fields)
    text = json.dumps(dict(included_fields), ensure_ascii=rng.random() < 0.5)
    return text[: rng.randrange(len(text))] if rng.random() < 0.03 else text


def _make_sales_lines(rng: Random) -> list[tuple]:
    def format_csv_field(value) -> str:
        text = (
            ""
            if value is None
            else str(value).replace('"', "").replace("\\", "").replace("\n", " ")
        )
        return f'"{text}"' if "," in text or rng.random() < 0.05 else text

    def make_line() -> str:
        sale_id, *other_fields = _make_sale(rng)
        text = ",".join(
            map(
                format_csv_field,
                [
                    _maybe_edge_case(rng, sale_id, ["x", " 7 ", "7.9", "9" * 20]),
                    *other_fields,
                ],
            )
        )
        malformed_lines = [
            "",
            "   ",
            ",".join(schemas.SALES.names),
            "TOTAL,12",
            "1;2;3",
            f"{text},extra",
            f"{text},",
            "," * 10,
        ]
        return _maybe_edge_case(rng, text, malformed_lines)

    files = [
        (f"lote-{file_no}.csv", _BASE_TIME + _seconds(rng.randrange(4)))
        for file_no in range(12)
    ]
    lines = _add_duplicates(rng, [make_line() for _ in range(400)])
    return [
        (line_no, *files[line_no * len(files) // len(lines)], text)
        for line_no, text in enumerate(lines)
    ]


def _make_customer_lines(rng: Random) -> list[tuple]:
    def make_line() -> str:
        record = dict(zip(schemas.CUSTOMERS.names, _make_customer(rng), strict=True))
        invalid_fields = [
            {"id_cliente": "1"},
            {"id_cliente": 1.5},
            {"id_cliente": 2**63},
            {"antiguedad_meses": 2**31},
        ]
        return _maybe_edge_case(
            rng,
            json.dumps(record | _maybe_edge_case(rng, {"nota": [{}]}, invalid_fields)),
            _INVALID_JSON_RECORDS,
        )

    def make_arrival_time() -> datetime.datetime:
        return datetime.datetime.fromisoformat(rng.choice(_DAYS)) + _seconds(
            rng.choice([-1, 0, 0, 1e-6])
        )

    lines = _add_duplicates(rng, [make_line() for _ in range(150)])
    return [(line_no, make_arrival_time(), text) for line_no, text in enumerate(lines)]


def _make_documents(rng: Random) -> list[tuple]:
    def make_reading_xml() -> str:
        values = zip(schemas.TELEMETRY_TAGS.names, _make_reading(rng), strict=True)
        tags = [
            f"<{tag}>{escape(text)}</{tag}>" if text else f"<{tag}/>"
            for tag, text in values
            if text is not None
        ]
        tags.append(
            _maybe_edge_case(
                rng, "", ["<nota><zona>x</zona></nota>", "<!-- resent -->", "\n  "]
            )
        )
        rng.shuffle(tags)
        return "<evento{}>{}</evento>".format(
            _maybe_edge_case(rng, "", [' v="2"']), "".join(tags)
        )

    def make_document(n_readings: int) -> str:
        readings = "".join(make_reading_xml() for _ in range(n_readings))
        return f"<?xml version='1.0' encoding='utf-8'?>\n<telemetria>{readings}</telemetria>"

    edge_case_docs = [
        "<telemetria/>",
        "<telemetria><evento/><evento></evento></telemetria>\n<!-- end -->",
        f"<telemetria><grupo>{make_reading_xml()}</grupo>{make_reading_xml()}</telemetria>",
        '<telemetria><evento><zona k="v">N&#79;RTE</zona><estado><![CDATA[A&B]]></estado></evento></telemetria>',
        "<telemetria><evento><zona> </zona><estado> &amp; b </estado><id_camion>null</id_camion></evento></telemetria>",
    ]
    malformed_docs = [
        "",
        "not xml",
        make_document(3)[:-5],
        make_document(2) + "<telemetria/>",
        make_document(2).replace("</evento>", "&", 1),
    ]
    docs = _add_duplicates(
        rng,
        [make_document(rng.choice([1, 2, 25])) for _ in range(20)]
        + edge_case_docs
        + malformed_docs,
    )
    return [
        (doc_no, _BASE_TIME + _seconds(rng.randrange(5)), text)
        for doc_no, text in enumerate(docs)
    ]
