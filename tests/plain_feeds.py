"""Pure-Python reference implementation of feed file parsing, used to compute expected results.

CSV is parsed with the standard library's reader and XML with a DOM parser. The package under test
uses neither.
"""

import csv
import io
import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from commonpot import schemas
from tests.awkward_tables import INSTALMENT_TAGS, column_to_xml_tag
from tests.helpers import stored

NULL_TOKENS = set(
    "|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#NA|#N/A|#N/A N/A"
    "|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN".split("|")
)
CSV_COLUMNS = {"contribution": schemas.CONTRIBUTIONS, "project": schemas.PROJECTS}

# For each feed, map column names to (XML tag path, data type).
XML_COLUMNS = {
    "contribution": {
        **{
            name: ([column_to_xml_tag(name)], data_type)
            for name, data_type in schemas.GLOBAL_CONTRIBUTION_SCALARS.items()
        },
        **{
            f"{prefix.lower()}_{suffix}": ([wrapper, wrapper, prefix + tag], data_type)
            for wrapper, prefix in INSTALMENT_TAGS.items()
            for suffix, tag, data_type in (
                ("date", "Date", schemas.TIMESTAMP_TYPE),
                ("currency", "Currency", "string"),
                ("amount_usd", "AmountUSD", schemas.MONEY_TYPE),
            )
            if prefix + tag != "WriteoffCurrency"
        },
    },
    "project": {
        name: ([column_to_xml_tag(name)], data_type)
        for name, data_type in (schemas.GLOBAL_PROJECTS | {"remarks": "string"}).items()
        if name != "feed_year"
    },
}


@dataclass
class ParsedFile:
    download: dict
    verdict: str | None
    header: list[str] | None = None
    texts: list[dict] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)
    overlong: int = 0


def parse_value(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    if data_type in (schemas.TIMESTAMP_TYPE, "date"):
        timestamp = _parse_timestamp(text.strip())
        return timestamp.date() if timestamp and data_type == "date" else timestamp
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text.strip()):
        return None
    number = Fraction(text.strip())
    if data_type == "double":
        return float(number) if abs(number) < 2**1024 else None
    if data_type == schemas.MONEY_TYPE:
        cents = int(abs(number) * 100 + Fraction(1, 2))
        return (
            Decimal(cents if number > 0 else -cents).scaleb(-2)
            if cents < 10**20
            else None
        )
    limit = 2**31 if data_type == "int" else 2**63
    return int(number) if number.denominator == 1 and -limit <= number < limit else None


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)?)?", text
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


@cache
def csv_files(data_dir: str) -> list[ParsedFile]:
    return [_parse_csv(download) for download in stored(data_dir, "fund_feed_files")]


@cache
def xml_files(data_dir: str) -> list[ParsedFile]:
    return [_parse_xml(download) for download in stored(data_dir, "global_feed_files")]


def records(files: list[ParsedFile], feed: str) -> list[dict]:
    """Return a feed's records, each merged with the columns of its source download."""
    feed_files = (file for file in files if file.download["feed"] == feed)
    return [file.download | record for file in feed_files for record in file.records]


def _get_download_error(download: dict) -> str | None:
    if download["http_status"] != 200:
        return "http_error"
    if download["feed"] not in CSV_COLUMNS:
        return "unknown_feed"
    return None if download["body"] else "empty"


def _parse_csv(download: dict) -> ParsedFile:
    if _get_download_error(download) or download["body"].count('"') % 2:
        return ParsedFile(download, _get_download_error(download) or "malformed")
    buffer = io.StringIO(download["body"].removeprefix("\ufeff"), newline="")
    header, *rows = [row for row in csv.reader(buffer) if row] or [None]
    schema = CSV_COLUMNS[download["feed"]]
    if not {column_to_xml_tag(name) for name in list(schema)[:9]} <= set(header or ()):
        return ParsedFile(download, "missing_column", header)
    parsed_file = ParsedFile(download, "ok", header)
    for row in rows:
        if len(row) > len(header):
            parsed_file.overlong += 1
            continue
        values = [None if value in NULL_TOKENS else value for value in row] + [
            None
        ] * len(header)
        raw_fields = {name: values[header.index(name)] for name in header}
        typed_fields = {
            name: parse_value(
                raw_fields.pop(column_to_xml_tag(name), None), schema[name]
            )
            for name in schema
        }
        parsed_file.records.append(
            typed_fields
            | {"extra_fields": raw_fields, "remarks": raw_fields.get("Remarks")}
        )
    return parsed_file


def _parse_xml(download: dict) -> ParsedFile:
    if _get_download_error(download):
        return ParsedFile(download, _get_download_error(download))
    try:
        root = minidom.parseString(download["body"]).documentElement
    except ExpatError:
        return ParsedFile(download, "malformed")
    columns = XML_COLUMNS[download["feed"]]
    nodes = root.getElementsByTagName("DonorContribution")
    if download["feed"] == "project":
        nodes = _find_children([root], "Project")
    raw_records = [
        {name: _first_text(node, columns[name][0]) for name in columns}
        for node in nodes
    ]
    typed_records = [
        {name: parse_value(row[name], columns[name][1]) for name in row}
        for row in raw_records
    ]
    return ParsedFile(download, "ok", texts=raw_records, records=typed_records)


def _find_children(nodes: list, tag: str) -> list:
    return [
        child for node in nodes for child in node.childNodes if child.nodeName == tag
    ]


def _first_text(node, path: list[str]) -> str | None:
    nodes = [node]
    for tag in path:
        nodes = _find_children(nodes, tag)
    children = nodes[0].childNodes if nodes else []
    return (
        "".join(child.data for child in children if isinstance(child, minidom.Text))
        or None
    )
