"""Test that data round-trips unchanged through files, raw ingestion, the Kafka topic and extracts."""

import csv
import json
from collections import Counter
from pathlib import Path
from random import Random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from cartage import schemas
from cartage.plans import bronze, landing, layout
from cartage.plans.publishing import publish_truck_events
from cartage.sources import extracts, files
from cartage.sources.storage import Storage
from cartage.sources.topic import KafkaTopic, from_kafka_columns
from tests.plain_parsers import parse_documents
from tests.support import (
    assert_same_rows,
    parse_utc,
    run_reference_sql,
    collect_dicts,
    create_df,
    read_raw_table,
    stopping_after,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("land", "name", "empty_text"),
    [
        (landing.land_sales_csv, "ventas", None),
        (landing.land_customers_json, "clientes", ""),
        (landing.land_telemetry_xml, "gps_camiones", ""),
    ],
)
def test_landing_round_trips_raw_tables_and_overwrites_previous_write(
    spark, sample, awkward, tmp_path, land, name, empty_text
):
    for data_dir in (sample, awkward):
        rows = collect_dicts(read_raw_table(data_dir, name))
        expected = [
            {
                column: empty_text if value == "" else value
                for column, value in row.items()
            }
            for row in rows
        ]
        assert_same_rows(collect_dicts(land(spark, data_dir, str(tmp_path))), expected)


@pytest.mark.parametrize(
    ("write", "read", "schema"),
    [
        (files.write_sales_csv, files.read_sales_csv, schemas.SALES),
        (files.write_customers_json, files.read_customers_json, schemas.CUSTOMERS),
        (files.write_telemetry_xml, files.read_telemetry_xml, schemas.TELEMETRY),
    ],
)
def test_random_text_with_special_characters_round_trips(
    spark, tmp_path, write, read, schema
):
    random = Random(5)
    tokens = [
        *" ,;\"'\\#&<>\n\r\ta\x85\u2028\ufeff\U0001f69a",
        "]]>",
        "<!--",
        "</evento>",
        "&amp;",
        "null",
    ]

    def generate_value(type_name: str):
        return (
            "".join(random.choices(tokens, k=random.randint(1, 4)))
            if type_name == "string"
            else random.randrange(9)
        )

    rows = [
        tuple(generate_value(field.dataType.typeName()) for field in schema)
        for _ in range(2000)
    ]
    write(create_df(spark, schema, rows), str(tmp_path))
    assert Counter(collect_tuples(read(spark, str(tmp_path)))) == Counter(rows)


def test_written_files_are_readable_by_standard_parsers(spark, tmp_path):
    sales = [(1, 2, 3, *[' "a", \\\n'] * 8), (None,) * 11]
    folder = files.write_sales_csv(
        create_df(spark, schemas.SALES, sales).coalesce(1), f"{tmp_path}/csv"
    )
    with next(Path(folder).glob("*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [
            schemas.SALES.names,
            [str(value) for value in sales[0]],
            [""] * 11,
        ]
    assert collect_tuples(files.read_sales_csv(spark, folder)) == sales

    customers = [(2**60, "Petén", None, None), (None,) * 4]
    folder = files.write_customers_json(
        create_df(spark, schemas.CUSTOMERS, customers).coalesce(1), f"{tmp_path}/json"
    )
    lines = next(Path(folder).glob("*.json")).read_text(encoding="utf-8").splitlines()
    assert list(map(json.loads, lines)) == [
        {"id_cliente": 2**60, "segmento": "Petén"},
        {},
    ]
    assert collect_tuples(files.read_customers_json(spark, folder)) == customers

    readings = [(" ", None, "", "</evento>", None, "null", None, "a & b"), (None,) * 8]
    folder = files.write_telemetry_xml(
        create_df(spark, schemas.TELEMETRY, readings).coalesce(1), f"{tmp_path}/xml"
    )
    root = ElementTree.parse(next(Path(folder).glob("*.xml"))).getroot()
    assert [root.tag, *(child.tag for child in root)] == [
        "telemetria",
        "evento",
        "evento",
    ]
    assert [element.tag for element in root[0]] == [
        "id_evento",
        "zona",
        "estado",
        "toneladas",
        "timestamp",
    ]
    assert collect_tuples(files.read_telemetry_xml(spark, folder)) == readings


def test_folder_retains_last_committed_write_and_unrelated_files(
    spark, tmp_path, monkeypatch
):
    def write_customer(customer_id: int) -> None:
        files.write_customers_json(
            create_df(spark, schemas.CUSTOMERS, [(customer_id, "a", "b", 1)]),
            str(tmp_path),
        )

    def collect_ids(df) -> list[int]:
        return sorted(row["id_cliente"] for row in collect_dicts(df))

    (tmp_path / "part-of-another-tool.json").write_text('{"id_cliente": 0}')
    write_customer(1)
    write_customer(2)
    with stopping_after(monkeypatch, Storage, "write_file", 0):
        write_customer(3)
    assert (
        collect_ids(spark.read.json(str(tmp_path)))
        == collect_ids(spark.read.json(str(tmp_path), recursiveFileLookup=True))
        == [0, 2]
    )
    with stopping_after(monkeypatch, Storage, "move", 1):
        write_customer(4)
    assert (
        collect_ids(files.read_customers_json(spark, str(tmp_path)))
        == collect_ids(spark.read.json(str(tmp_path)))
        == [0, 4]
    )


def test_csv_reader_matches_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "a [1] 100%.csv").write_text(
        '\ufeff"monto",id_venta,nota.1\r\n5,1,"x, y"\r\n'
    )
    (tmp_path / "b.csv").write_text('id_venta,Monto,tienda\n2,7,"two\nlines"\n')
    (tmp_path / "c.csv").write_text("")
    df = files.read_sales_csv(spark, str(tmp_path))
    assert df.columns[:11] == schemas.SALES.names
    assert [
        {name: value for name, value in row.items() if value}
        for row in collect_dicts(df.orderBy("id_venta"))
    ] == [
        {"id_venta": 1, "monto": "5", "nota.1": "x, y"},
        {"id_venta": 2, "tienda": "two\nlines", "Monto_": "7"},
    ]


def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    for store, is_split in [('"a, b"', True), ('"a\nb"', False)]:
        (tmp_path / "sales.csv").write_text(
            "tienda,id_venta\n"
            + "".join(f"{store},{sale_id}\n" for sale_id in range(2000))
        )
        rows = collect_dicts(
            files.read_sales_csv(spark, str(tmp_path)).withColumn(
                "task", F.spark_partition_id()
            )
        )
        assert sorted(row["id_venta"] for row in rows) == list(range(2000))
        assert (len({row["task"] for row in rows}) > 1) == is_split


def test_telemetry_reader_handles_missing_source_and_single_document(spark, tmp_path):
    path = tmp_path / files.TELEMETRY_SOURCE
    empty_df = files.read_telemetry_xml(spark, str(path))
    assert (empty_df.schema, empty_df.count()) == (schemas.TELEMETRY, 0)
    path.write_text(
        "<telemetria><evento><timestamp>now</timestamp><id_evento>1</id_evento></evento></telemetria>"
    )
    assert collect_tuples(files.read_telemetry_xml(spark, str(path))) == [
        ("1", *[None] * 6, "now")
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_xml_ingestion_matches_reference_parser_and_quarantines_malformed_documents(
    spark, lake, request, data
):
    data_dir = request.getfixturevalue(data)
    readings, malformed = parse_documents(data_dir)
    assert_same_rows(
        collect_dicts(bronze.bronze_telemetry_xml(spark, data_dir, lake.root)), readings
    )
    assert_same_rows(
        collect_dicts(lake.table(layout.QUARANTINE_DOCUMENTS).read()), malformed
    )


@pytest.mark.parametrize(
    ("load", "name", "table"),
    [
        (bronze.bronze_sales_csv, "ventas_csv", layout.BRONZE_SALES),
        (bronze.bronze_customers_json, "clientes_json", layout.BRONZE_CUSTOMERS),
    ],
)
def test_bronze_preserves_raw_text_of_malformed_lines(
    spark, awkward, lake, load, name, table
):
    load(spark, awkward, lake.root)
    source_lines = {
        line["id_linea"]: line["linea"]
        for line in collect_dicts(read_raw_table(awkward, name))
    }
    malformed = dict(
        collect_tuples(
            lake.table(table).read().where("malformed").select("id_linea", "raw_text")
        )
    )
    assert malformed and malformed.items() <= source_lines.items()


def test_published_messages_decode_to_source_readings(spark, awkward):
    readings = [
        row
        for row in run_reference_sql("silver_telemetry_clean", awkward)
        if row["fecha_hora"]
    ]
    messages = collect_dicts(publish_truck_events(spark, awkward))
    fields = schemas.TELEMETRY.names[1:-1]
    expected = Counter(
        (str(row["fecha_hora"]), *map(row.get, fields)) for row in readings
    )
    assert (
        Counter((str(row["event_time"]), *map(row.get, fields)) for row in messages)
        == expected
    )
    assert (
        Counter(
            tuple(map(json.loads(row["valor"]).get, ["timestamp", *fields]))
            for row in messages
        )
        == expected
    )


def test_kafka_source_starts_at_earliest_offset_and_maps_rows_to_topic_records(spark):
    """Spark's Kafka connector is an optional JAR, so only the options and column mapping are tested."""
    topic = KafkaTopic("broker.example:9092")
    assert {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }.items() <= topic.reader_options().items()
    assert {
        "topic": "gpscamiones",
        "kafka.acks": "all",
    }.items() <= topic.writer_options().items()
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = from_kafka_columns(
        create_df(
            spark,
            kafka_schema,
            [(None, "Petén".encode(), 2, 2**40, parse_utc("2026-07-01"))],
        )
    )
    assert (records_df.schema, collect_tuples(records_df)) == (
        schemas.TOPIC_RECORDS,
        [(2**40, 2, parse_utc("2026-07-01"), "Petén")],
    )


@pytest.mark.usefixtures("as_if_large")
def test_extract_overwrites_previous_output_with_single_sorted_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Storage, "write_file")
    rows = [
        (number * 1_000_000.25, f' "Petén", {number}\n') for number in range(200, 0, -1)
    ]
    df = create_df(spark, "amount double, name string", rows).repartition(5)
    path = tmp_path / "mart" / "mart.csv"
    extracts.write_extract(df.limit(3), ["name"], str(path))
    extracts.write_extract(df, [F.desc("amount")], str(path))
    assert [
        file for file in path.parent.iterdir() if not file.name.startswith(".")
    ] == [path]
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["amount", "name"],
            *([f"{amount:.2f}", name] for amount, name in rows),
        ]
