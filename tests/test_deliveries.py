"""Edge cases in CSV, JSON and XML delivery parsing, checked against Python's parsers. All inputs are synthetic."""

import json

from cartage import schemas
from cartage.sources.deliveries import (
    parse_customer_lines,
    parse_sales_lines,
    parse_telemetry_documents,
)
from tests.plain_parsers import parse_document
from tests.support import parse_utc, collect_dicts, create_df, collect_tuples

ARRIVAL_TIME = parse_utc("2026-07-01")


def test_unquoted_sales_lines_split_on_every_comma(spark):
    line = "1,2,3,4,5,6,7,8,9,10,11"
    stores = [
        "a\uffffb",
        "after",
        "a\nb",
        "a\rb",
        "a\\",
        "a\x00b",
        " ",
        "null",
        "\\N",
        "x" * 2_000_000,
    ]
    texts = [
        "\t",
        ",",
        f"{line}\r",
        f"\ufeff{line}",
        f"#{line}",
        line[:-2],
        line[:-3],
        line + ",1" * 50_000,
    ]
    texts += [line.replace("9", store) for store in stores]

    def build_expected_row(text: str) -> tuple:
        fields = text.split(",")
        is_malformed = len(fields) != 11
        return (
            *(field or None for field in (fields + [""] * 11)[:11]),
            is_malformed,
            text if is_malformed else None,
        )

    parsed_df = parse_sales_lines(
        create_df(
            spark,
            schemas.SALES_LINES,
            [(0, "a.csv", ARRIVAL_TIME, text) for text in texts],
        )
    )
    assert [row[3:] for row in collect_tuples(parsed_df)] == list(
        map(build_expected_row, texts)
    )


def test_customer_line_must_be_exactly_one_json_object(spark):
    id_literals = [
        "1",
        "-0",
        "01",
        "+1",
        "1.",
        "1e2",
        '""',
        "true",
        "tru",
        '[1, {"ciudad": "x"}]',
        "[1,}",
        "1 /* one */",
    ]
    texts = [f'{{"id_cliente": {value}, "ciudad": "a"}}' for value in id_literals]
    texts += [
        "\t{}\r\n",
        "{}{}",
        "{},{}",
        "{}}",
        "{} x",
        "\ufeff{}",
        "\t",
        '"}"',
        '{"a": 1,}',
        '{"a": "\t"}',
    ]
    texts += [
        '{"ID_CLIENTE": 1}',
        '{"id_\\u0063liente": 1}',
        "{id_cliente: 1}",
        '{"ciudad": "\\u0000\\ud83d\\ude9a"}',
    ]
    texts += [
        '{"id_cliente": 1},null] {}',
        '{"id_cliente": 1},{"_seal": 1}] {}',
        '{"a": "\\u12"}',
        '{"ciudad": "\\u12"}',
    ]
    texts += [f'{{"id_cliente": {"9" * 1001}, "ciudad": "{"7" * 1001}"}}']

    def build_expected_row(text: str) -> tuple:
        try:
            record = dict(json.loads(text))
        except ValueError:
            return None, None, True
        customer_id = record.get("id_cliente")
        return (
            (
                customer_id
                if type(customer_id) is int and abs(customer_id) < 2**63
                else None
            ),
            record.get("ciudad"),
            False,
        )

    parsed_df = parse_customer_lines(
        create_df(
            spark, schemas.CUSTOMER_LINES, [(0, ARRIVAL_TIME, text) for text in texts]
        )
    )
    assert collect_tuples(
        parsed_df.select("id_cliente", "ciudad", "malformed")
    ) == list(map(build_expected_row, texts))


def test_xml_must_be_well_formed_with_exact_tag_names(spark):
    def build_document(tags: str = "") -> str:
        return f"<telemetria><evento>{tags}<estado>E</estado></evento><evento/></telemetria>"

    zones = [
        "NO<!-- c -->RTE",
        "a<![CDATA[<Zona>]]>c",
        "a\r\nb&#13;",
        "&#x1F69A;&lt;",
        "&nbsp;",
        "\x01",
        "$1 \\1",
    ]
    fragments = [
        "<zona>a</zona><Zona>b</Zona>",
        "<ZONA>a</zona>",
        "<n><n/><zona/></n>",
        "<n>a & b</n>",
        "text",
    ]
    texts = [
        build_document(f"<zona>{zone}</zona>") for zone in [*zones, "y&amp;" * 50_000]
    ] + list(map(build_document, fragments))
    texts += [
        prefix + build_document()
        for prefix in [
            "\ufeff",
            "\n ",
            "<!DOCTYPE telemetria>",
            " <?xml version='1.0'?>",
        ]
    ]
    texts += [
        build_document() + suffix
        for suffix in [
            "\n",
            "x",
            build_document(),
            "<!-- </a> -->",
            "<!-- open",
            "</telemetria>",
        ]
    ]
    texts += [
        build_document().replace("evento", "Evento"),
        "<evento><zona>a</zona></evento>",
        "<?xml version='1.0'?>",
    ]

    documents_df = create_df(
        spark, schemas.TELEMETRY_DOCUMENTS, [(0, ARRIVAL_TIME, text) for text in texts]
    )
    parsed_rows = collect_dicts(parse_telemetry_documents(documents_df))
    assert [
        None if row["malformed"] else row["readings"] or [] for row in parsed_rows
    ] == list(map(parse_document, texts))


def test_xml_with_custom_entities_is_quarantined_with_reason(spark):
    text = '<!DOCTYPE telemetria [<!ENTITY z "SUR">]><telemetria><evento><zona>&z;</zona></evento></telemetria>'
    parsed_df = parse_telemetry_documents(
        create_df(spark, schemas.TELEMETRY_DOCUMENTS, [(0, ARRIVAL_TIME, text)])
    )
    assert collect_tuples(parsed_df.select("readings", "raw_text", "reason")) == [
        (None, text, "own_entity")
    ]
