"""Export the three report tables as fixed-name files that can be read without Spark or a manifest.

Each table is written to `<name>.csv`, with its title and footnotes in a `<name>.notes.json`
sidecar. Unlike a release, the export is not atomic: the six files are overwritten individually.
"""

import json
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.jobs import methodology
from commonpot.operators.instalments import flatten
from commonpot.operators.selection import filter_donor_year, filter_global_donor_year
from commonpot.operators.totals import union_by_name
from commonpot.plans import crosswalk, funding, summary
from commonpot.settings import Scope
from commonpot.sinks.csv_files import read_csv_text, overwrite_csv_file
from commonpot.sinks.releases import run_concurrently
from commonpot.sources.tables import Tables
from commonpot.storage import Folder


class _TableLayout(NamedTuple):
    caption: methodology.Caption
    headings: str
    paid_column: int


# Each table's caption, published column headers and the index of its paid amount column.
_TABLE_LAYOUTS = {
    "paid_ratio_table": _TableLayout(
        methodology.PAID_RATIO_CAPTION,
        "Pooled Fund / Country|Pledged|Paid|Records|Paid %",
        2,
    ),
    "annotated_crosswalk": _TableLayout(
        methodology.CROSSWALK_CAPTION,
        "Country / Fund|Dec 2025 MOU|May 2026 tranche|CBPF API|{label} pledged|{label} paid"
        "|Contribution records|Pooled fund name|{year} projects|Project budget|Notes",
        5,
    ),
    "combined_summary_display": _TableLayout(
        methodology.SUMMARY_CAPTION,
        "Fund|Pledged|Paid|Outstanding|Records|Dec MOU|May Notice",
        2,
    ),
}


def publish(tables: Tables, folder: str, scope: Scope, run_date: date) -> None:
    """Write the tables for one donor and year. All three are computed before any file changes."""
    spark = tables.spark
    donor_df = filter_donor_year(tables.contributions, scope)
    global_donor_df = flatten(
        filter_global_donor_year(tables.global_contributions, scope)
    )
    lookups = tables.announcements, tables.aliases
    formatted_dfs = run_concurrently(
        spark,
        lambda: funding.format_paid_ratios(funding.compute_paid_ratios(donor_df)),
        lambda: crosswalk.format_crosswalk(
            crosswalk.build_annotated_crosswalk(
                donor_df, tables.projects, *lookups, tables.note_rules, scope
            )
        ),
        lambda: summary.format_summary(
            summary.combined_summary(donor_df, global_donor_df, *lookups)
        ),
    )

    def write_table(name: str, df: DataFrame) -> None:
        layout = _TABLE_LAYOUTS[name]
        headers = (
            header.format(label=scope.donor_label, year=scope.year)
            for header in layout.headings.split("|")
        )
        overwrite_csv_file(df.toDF("row_no", *headers), "row_no", folder, f"{name}.csv")
        notes_df = methodology.build_table_notes(spark, layout.caption, scope, run_date)
        notes = dict(notes_df.select("item_name", "item_value").collect())
        metadata = {
            "title": notes["Title"],
            "date_note": f"Figures as of {notes['Run date']}",
            "source_note": notes["Source"],
            "method_note": notes["Method"],
        }
        Folder(spark, folder).replace_text(
            f"{name}.notes.json", json.dumps(metadata, indent=1)
        )

    run_concurrently(
        spark,
        *(
            partial(write_table, *item)
            for item in zip(_TABLE_LAYOUTS, formatted_dfs, strict=True)
        ),
    )


def describe_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, total paid, headers, title and notes of each published file."""

    def describe_file(name: str, layout: _TableLayout) -> DataFrame:
        csv_df = read_csv_text(spark, [f"{folder}/{name}.csv"])
        notes = json.loads(Folder(spark, folder).read_text(f"{name}.notes.json"))
        paid_col = csv_df[layout.paid_column].alias("paid")
        return csv_df.select(
            paid_col, F.monotonically_increasing_id().alias("place")
        ).agg(
            F.lit(name).alias("table_name"),
            F.lit(f"{name}.csv").alias("file_path"),
            F.count("*").alias("row_count"),
            F.max_by("paid", "place").alias("total_paid"),
            F.lit("|".join(csv_df.columns)).alias("headings"),
            *(F.lit(text).alias(key) for key, text in notes.items()),
        )

    return union_by_name(*(describe_file(*item) for item in _TABLE_LAYOUTS.items()))
