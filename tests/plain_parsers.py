"""Reference telemetry parsers that use Python's XML parser to cross-check Spark's."""

from xml.etree import ElementTree

from cartage import schemas
from tests.support import collect_dicts, read_raw_table


def parse_document(text: str) -> list[dict] | None:
    """Return the known tag values for each reading, or None if the XML is malformed."""
    try:
        elements = ElementTree.fromstring(text).findall(schemas.XML_ROW_TAG)
    except ElementTree.ParseError:
        return None
    return [
        {tag: element.findtext(tag) for tag in schemas.TELEMETRY_TAGS.names}
        for element in elements
    ]


def parse_documents(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Parse the telemetry XML in ``data_dir`` and return the readings and the malformed documents."""
    readings, malformed = [], []
    for document in collect_dicts(read_raw_table(data_dir, "gps_xml")):
        text = document.pop("contenido")
        parsed = parse_document(text)
        if parsed is None:
            malformed.append(document | {"raw_text": text, "reason": "malformed"})
        else:
            readings += [
                document
                | dict(zip(schemas.TELEMETRY.names, tags.values(), strict=True))
                for tags in parsed
            ]
    return readings, malformed
