"""Random tables sampled from small pools of edge-case values to force key collisions and ties.

All names, amounts and deliberately malformed files are synthetic test data.
"""

import csv
import io
import random
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from commonpot import schemas

LONG_NAME_PREFIX = "Federated Cantons of the Upper Valley, "
FUNDS = [
    "Aland",
    "Aland ",
    "\xa0Aland",
    "ALAND",
    "Aland (RhPF)",
    "Aland (x) East",
    "Oldland",
    "Midland",
    "Borea (ESAHF-2)",
    "Borea (x (y))",
    "Borea (open",
    "Borea\t(AP-RHPF)",
    "RhPF Corvo",
    "Corvo (line\nbreak RhPF)",
    "(Reserve)",
    "",
    " ",
    "TOTAL",
    "CERF",
    "NA",
    "007",
    "Zhemé 𝔘",
    'a/b\\c:d*e?[f]%20="g"',
    "..",
    "__HIVE_DEFAULT_PARTITION__",
    f"{LONG_NAME_PREFIX}North",
    f"{LONG_NAME_PREFIX}South",
]
DONORS = [
    "United States",
    "United States",
    " United States\t",
    "\xa0United States\u3000",
    "UNITED STATES",
    "United  States",
    "United States of America",
    "United States of America\n",
    "Élan",
    "élan",
    "Elan",
    "Kingdom of Elan",
    "",
    " ",
]
ORGANIZATIONS = [
    "River Relief",
    "river  relief ",
    "River Reliefs",
    "Rivar Reliefs",
    "Rivar Belief",
    "RiverRelief",
    "Rivar Beliefs",
    "Aid One",
    "Aid Ones",
    "Aid Onesx",
    "Aid On",
    "AID ONE",
    "Фонд Помощь",
    "фонд помошь",
    "Care 𝔘nited",
    "Care 𝔙nited",
    "abcdefgh",
    "bacdefgh",
    "",
    " ",
]
TEXTS = [
    "wells and pumps",
    'say "hi", then go',
    "two\nlines",
    "back\\slash\\",
    " padded ",
    "NA",
    "",
    "#1",
    "carriage\r\nreturn",
    '"',
    "null",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0",
        "0.5",
        "-0.5",
        "1.5",
        "0.01",
        "100",
        "100",
        "200",
        "-100",
        "1234.5",
        "500000",
        "-500000",
        "2500000",
        "3500000",
        "1200000000",
    )
]
# Includes timestamps in New York's DST gap and at both boundaries of the report year.
TIMES = [
    datetime(2024, 2, 29),
    datetime(2024, 5, 29, 23),
    datetime(2025, 9, 30),
    datetime(2025, 9, 29),
    datetime(2025, 12, 16),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 30, 0, 1),
    datetime(2026, 7, 1, 12),
    datetime(2026, 7, 2),
    datetime(2026, 12, 31),
    datetime(2027, 1, 1),
]
YEARS = [2020, 2022, 2023, 2025, 2026, 2026, 2026]
NUMBER_TEXTS = [
    "2026",
    "2026",
    "2026",
    "2026.0",
    " 2026 ",
    "2.026E3",
    "3",
    "4",
    "+5",
    "2025",
    "1.005",
    "-1.005",
    "1,000",
    "$5",
    "tbd",
    "1e30",
    "99999999999",
    "NaN",
    "",
]
TIME_TEXTS = [
    "2026-03-08",
    "2026-03-08T02:30:00",
    " 2026-01-02 03:04:05.25Z",
    "2026-01-02T03:04:05+02:00",
    "2026-02-30",
    "3/9/2026",
    "pending",
    "",
]
INSTALMENT_TAGS = {
    "donorpledge": "Pledge",
    "donorcommitment": "Commitment",
    "donorreceived": "Received",
    "donorwriteoff": "Writeoff",
}


def polygon_wkb(*rings: list[tuple[float, float]], order: str = "<") -> bytes:
    parts = [struct.pack(f"{order}BII", order == "<", 3, len(rings))]
    for ring in rings:
        parts.append(struct.pack(f"{order}I", len(ring) + 1))
        parts += [struct.pack(f"{order}dd", *vertex) for vertex in [*ring, ring[0]]]
    return b"".join(parts)


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    return {
        "fund_contributions": gen.with_repeats(
            [gen.contribution() for _ in range(500)]
        ),
        "fund_projects": gen.with_repeats([gen.project() for _ in range(500)]),
        "contribution_updates": gen.with_repeats([gen.update(n) for n in range(200)]),
        "global_contributions": gen.with_repeats(
            [gen.global_contribution() for _ in range(150)]
        ),
        "global_projects": gen.with_repeats([gen.global_project() for _ in range(200)]),
        "fund_feed_files": gen.downloads(gen.csv_body),
        "global_feed_files": gen.downloads(gen.xml_body),
        **_build_fixed_tables(),
    }


def _build_fixed_tables() -> dict[str, list[dict]]:
    first_date = date(2025, 12, 16)
    second_date = date(2026, 7, 1)
    polygons = [
        polygon_wkb(box(-9, -9, -6, -6)),
        polygon_wkb(box(-7, -7, -4, -4), order=">"),
    ]
    tables = {
        "announcements": [
            *(
                (country, "first", first_date)
                for country in ("Aland", "Borea", "Dropland", "Waitland")
            ),
            *(
                (country, "second", second_date)
                for country in ("Aland", "Aland", "Corvo", "Waitland")
            ),
            *(
                (country, "second", second_date)
                for country in ("CERF", "Newland (North)", "Aland East")
            ),
            ("Elsewhere", "third", second_date),
        ],
        "name_aliases": [
            ("Oldland", "country", "Midland"),
            ("Midland", "country", "Aland"),
            ("Aland", "choropleth", "Republic of Aland"),
            ("Borea", "boundary", "Rep. Borea"),
            ("United States of America", "donor", "United States"),
            ("Kingdom of Elan", "donor", "Elan"),
        ],
        "note_rules": [
            (3, "fund_names", "RhPF", "Regional."),
            (1, "country", "Aland", "Loses to the later rule."),
            (2, "country", "Waitland", 'Waiting, "so far".'),
            (4, "fund_names", "(x (", "Not a pattern."),
            (5, "neither", "Aland", "Never matches."),
        ],
        "boundaries": [
            ("Aland", polygon_wkb(box(-3, -3, 5, 5), box(0.5, 0.5, 2.5, 2.5))),
            ("Aland", polygon_wkb(box(4, 4, 7, 7))),
            (
                "Rep. Borea",
                polygon_wkb([(3, -8), (9, -8), (9, 3), (6, -5), (3, 3)], order=">"),
            ),
            ("Corvo", struct.pack("<BII", 1, 6, 2) + b"".join(polygons)),
            ("Waitland", None),
            ("Newland", polygon_wkb(box(-9, 0, -4, 9))[:-9]),
            ("Zheme 𝔘", b"\x07 no shape"),
            (None, polygon_wkb(box(-10, -10, 10, 10))),
        ],
    }
    return {
        table: [
            dict(zip(schemas.TABLE_SCHEMAS[table], record, strict=True))
            for record in records
        ]
        for table, records in tables.items()
    }


def column_to_xml_tag(column: str) -> str:
    overrides = {"contribution_year": "Year", "pledge_calc_usd": "PledgeCalcUSD"}
    return (overrides | {"project_id": "ProjectID"}).get(
        column, column.title().replace("_", "")
    )


class _RandomDataGenerator(random.Random):
    def some(self, pool):
        """Return a random value from the pool, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(pool)

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records, k=len(records) // 10)

    def contribution(self) -> dict:
        return {
            "contribution_code": self.some(["", *(f"C{n}" for n in range(600))]),
            "donor_name": self.some(DONORS),
            "fiscal_year": self.some(YEARS),
            "pooled_fund_id": self.some(range(-1, 24)),
            "pooled_fund_name": self.some(FUNDS),
            "pledge_amt": self.some(AMOUNTS),
            "paid_amt": self.some(AMOUNTS),
            "pledge_date": self.some(TIMES),
            "paid_date": self.some(TIMES),
            "source_fund_id": self.randrange(24) if self.random() < 0.25 else None,
        }

    def project(self) -> dict:
        edge_case_coords = [
            (0.0, 0.0),
            (-0.0, 0.0),
            (0.0, 1.0),
            (91.0, 1.0),
            (1.0, float("nan")),
        ]
        latitude, longitude = (
            self.choice(
                [*edge_case_coords, (None, 1.0), (90.0, -180.0), (2.0, float("inf"))]
            )
            if self.random() < 0.2
            else (self.uniform(-10, 10), self.uniform(-10, 10))
        )
        dates = [timestamp.date() for timestamp in TIMES]
        return {
            "chf_project_code": self.some(["", *(f"P{n}" for n in range(600))]),
            "allocation_year": self.some(YEARS),
            "pooled_fund_id": self.some(range(-1, 28)),
            "pooled_fund_name": self.some(FUNDS),
            "organization_name": self.some(ORGANIZATIONS),
            "organization_type": self.some(["Charity", "Agency", "Unknown", ""]),
            "project_title": self.some(TEXTS),
            "project_status": self.some(["Running", "Closed"]),
            "budget": self.some(AMOUNTS),
            "project_summary": self.some(TEXTS),
            "sector_name": self.some(["Water", "Food", "Unknown", ""]),
            "latitude": latitude,
            "longitude": longitude,
            "beneficiaries": self.some([0, -5, 1, 300, 10**12]),
            "approval_date": self.some(TIMES),
            "start_date": self.some(dates),
            "end_date": self.some(dates),
        }

    def update(self, update_id: int) -> dict:
        changed_at = self.some(TIMES)
        delay = self.choice(
            [timedelta(), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        return self.contribution() | {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": (changed_at or TIMES[0]) + delay,
            "withdrawn": self.random() < 0.2,
            "contribution_code": self.some(
                ["C1"] * 20 + [f"C{n}" for n in range(570, 610)]
            ),
            "pooled_fund_id": self.some([1, 1, 1, 99]),
            "pledge_amt": self.some([Decimal(100), Decimal(100), Decimal(0)]),
            "paid_amt": self.some([Decimal(100), Decimal(0)]),
        }

    def instalments(self) -> list | None:
        entries = [
            {
                "entry_date": self.choice([None, *TIMES[:5]]),
                "currency": self.choice([None, "USD", "EUR"]),
                "amount_usd": self.choice([None] * 5 + AMOUNTS),
            }
            for _ in range(self.choice([0, 1, 1, 2, 3] * 20 + [128, 300]))
        ]
        return self.some([[self.some([entry]) for entry in entries]])

    def global_contribution(self) -> dict:
        return {
            "contribution_id": self.some(range(100)),
            "contribution_code": self.some(["G1", "G2", ""]),
            "donor": self.some(DONORS),
            "contribution_year": self.some(YEARS),
            **{name: self.instalments() for name in schemas.INSTALMENT_LISTS},
        }

    def global_project(self) -> dict:
        return {
            "project_id": self.some(range(150)),
            "feed_year": self.choice(YEARS),
            "country_name": self.some(FUNDS),
            "agency_name": self.some(["Granary", "Clinics", ""]),
            "agency_short_name": self.some(["G", "C", ""]),
            "project_sector_name": self.some(["Water", "water", ""]),
            "window_full_name": self.some(["Quick", "Early"]),
            "total_amount_approved": self.some(AMOUNTS),
        }

    def downloads(self, make_body) -> list[dict]:
        files = []
        for feed in ("contribution", "project"):
            complete_files = [
                {
                    "feed": feed,
                    "feed_year": self.choice([2025, 2026, 2026]),
                    "fetched_at": self.choice(TIMES),
                    "http_status": 200,
                    "body": make_body(feed),
                }
                for _ in range(30)
            ]
            truncated = [
                file["body"][: self.randrange(len(file["body"]))]
                for file in complete_files[:5]
            ]
            bad_bodies = [None, "", "\ufeff\n", '<html lang="en>Oops', *truncated]
            faults = [
                {"feed": "other"},
                {"http_status": 503},
                *({"body": body} for body in bad_bodies),
            ]
            files += complete_files + [
                self.choice(complete_files) | fault for fault in faults
            ]
        return [
            file | {"file_id": n} for n, file in enumerate(self.with_repeats(files))
        ]

    def feed_text(self, column: str, data_type: str) -> str:
        if data_type in (schemas.TIMESTAMP_TYPE, "date"):
            return self.choice(TIME_TEXTS)
        if data_type != "string":
            return self.choice(NUMBER_TEXTS)
        if column in ("donor", "donor_name"):
            return self.choice(DONORS)
        return self.choice(FUNDS if column.endswith("_name") else TEXTS)

    def csv_body(self, feed: str) -> str:
        schema = schemas.CONTRIBUTIONS if feed == "contribution" else schemas.PROJECTS
        columns = [column for column in schema.items() if self.random() > 0.02]
        extra_columns = [
            ("remarks", "string"),
            ("a,b", "string"),
            ("", "string"),
            columns[1],
        ]
        columns += self.sample(extra_columns, self.randrange(4))
        self.shuffle(columns)
        buffer = io.StringIO()
        buffer.write(self.choice(["", "", "\ufeff", "\ufeff\r\n"]))
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n", "\n\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(column_to_xml_tag(name) for name, _ in columns)
        for _ in range(self.randrange(15)):
            values = [self.feed_text(*column) for column in columns]
            writer.writerow(self.choice([values] * 10 + [values[:3], [*values, ""]]))
        return self.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    def element(self, tag: str, text: str) -> str:
        plain_element = f"<{tag}>{escape(text)}</{tag}>"
        variants = [
            "",
            f'<{tag} nil="true"/>{plain_element}',
            f"{plain_element}<{tag}>second</{tag}>",
            f'<{tag} checked="yes"><![CDATA[{text}]]></{tag}>',
            f"<!-- {plain_element} -->",
            f"<{tag}>{escape(text[:2])}<!-- split -->{escape(text[2:])}</{tag}>",
        ]
        return self.choice([plain_element] * 20 + variants)

    def xml_record(self, feed: str) -> str:
        schema = schemas.GLOBAL_CONTRIBUTION_SCALARS
        if feed == "project":
            schema = schemas.GLOBAL_PROJECTS | {"remarks": "string"}
        children = [
            self.element(column_to_xml_tag(column), self.feed_text(column, data_type))
            for column, data_type in schema.items()
        ]
        if feed == "contribution":
            for wrapper, prefix in self.choices(list(INSTALMENT_TAGS.items()), k=5):
                entries = (
                    self.element(f"{prefix}Date", self.choice(TIME_TEXTS))
                    + self.element(f"{prefix}Currency", "USD")
                    + self.element(f"{prefix}AmountUSD", self.choice(NUMBER_TEXTS))
                    for _ in range(self.randrange(3))
                )
                inner_xml = "".join(
                    f"<{wrapper}>{entry}</{wrapper}>" for entry in entries
                )
                children.append(f"<{wrapper}>{inner_xml}</{wrapper}>")
            if self.random() < 0.05:
                children.append(self.xml_record(feed))
        self.shuffle(children)
        tag = "DonorContribution" if feed == "contribution" else "Project"
        record = f"<{tag}>{''.join(children)}</{tag}>"
        return self.choice([record] * 4 + [f"<Page><Results>{record}</Results></Page>"])

    def xml_body(self, feed: str) -> str:
        prolog = self.choice(["", '<?xml version="1.0" encoding="utf-8"?>\n', "\ufeff"])
        records = "\n".join(self.xml_record(feed) for _ in range(self.randrange(15)))
        return f"{prolog}<Root>{records}</Root>" + self.choice(
            [""] * 15 + ["\n", "<Root/>"]
        )
