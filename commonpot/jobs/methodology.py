"""Methodology notes describing how each bundle or table was built, with interpretation caveats."""

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.functions.display import format_timestamp, format_long_date
from commonpot.functions.text import concat_distinct_names
from commonpot.operators.announcements import FIRST_ANNOUNCEMENT, SECOND_ANNOUNCEMENT
from commonpot.operators.layout import unpivot_metrics
from commonpot.settings import ATTRIBUTION_CAVEAT, COUNTRY_FUNDS, Scope


@dataclass(frozen=True)
class Provenance:
    """Source locations and timestamp of a run."""

    contribution_source: str
    project_source: str
    run_time: datetime = field(default_factory=datetime.now)


def build_country_fund_methodology(
    announcements: DataFrame, scope: Scope, provenance: Provenance
) -> DataFrame:
    """Build the ten-item methodology table for the country-fund bundle."""

    def concat_countries(announcement: str) -> Column:
        country = F.when(F.col("announcement") == announcement, F.col("country"))
        return F.coalesce(concat_distinct_names(country, ", "), F.lit("")).alias(
            announcement
        )

    items = {
        **_get_provenance_items(provenance),
        "Contribution rows": "Each is one contribution of one donor to one country fund.",
        "Project rows": "Each is one project that a country fund approved.",
        "Donor rows": _describe_donor_filter(scope.donor, scope.year),
        "Linked projects": f"Allocated in {scope.year}, with a fund id that a donor row has.",
        "Countries in the first announcement": F.col(FIRST_ANNOUNCEMENT),
        "Countries in the second announcement": F.col(SECOND_ANNOUNCEMENT),
        "Caveat": ATTRIBUTION_CAVEAT,
    }
    return _build_item_listing(
        announcements.agg(
            concat_countries(FIRST_ANNOUNCEMENT), concat_countries(SECOND_ANNOUNCEMENT)
        ),
        items,
    )


def build_donor_funding_methodology(
    spark: SparkSession, scope: Scope, provenance: Provenance
) -> DataFrame:
    """Build the eight-item methodology table for the donor's funding bundle."""
    items = {
        **_get_provenance_items(provenance),
        "Mechanism": f"Country funds ({COUNTRY_FUNDS})",
        "Donor rows": _describe_donor_filter(scope.donor, scope.year),
        "Funding": "Donor rows totalled per fund id and name; rows lacking either are left out.",
        "Linked projects": f"Allocated in {scope.year}, with a fund name that a donor row has.",
        "Caveat": ATTRIBUTION_CAVEAT,
    }
    return _build_item_listing(_create_single_row_df(spark), items)


def build_global_fund_methodology(
    spark: SparkSession, scope: Scope, provenance: Provenance
) -> DataFrame:
    """Build the eight-item methodology table for the global-fund bundle."""
    items = {
        **_get_provenance_items(provenance),
        "Contribution rows": "Each is one contribution of one donor to the global fund.",
        "Project rows": "Each is one allocation; nothing links it to a contribution.",
        "Donor rows": _describe_donor_filter(scope.global_donor, scope.year),
        "Instalments": "Of each kind of amount only the first is read; later ones are not added.",
        "Caveat": ATTRIBUTION_CAVEAT,
    }
    return _build_item_listing(_create_single_row_df(spark), items)


@dataclass(frozen=True)
class Caption:
    """Title, source and method templates for a presentation table, filled from `Scope` fields."""

    title: str
    source: str
    method: str


PAID_RATIO_CAPTION = Caption(
    "Pledges and payments of {donor} to country funds, FY{year}",
    "Country-fund contribution feed; rows of donor {donor} in fiscal year {year}.",
    "Contributions go into pooled funds; pooled money is not direct project funding.",
)
CROSSWALK_CAPTION = Caption(
    "Countries announced by {donor} against its recorded funding, FY{year}",
    "Country-fund contribution and project feeds, and both announcements; rows of donor {donor} in "
    "fiscal year {year}, and projects allocated in {year} under the same fund names.",
    PAID_RATIO_CAPTION.method,
)
SUMMARY_CAPTION = Caption(
    "Funding from {donor} through country funds and the global fund, FY{year}",
    "Country-fund and global-fund contribution feeds, and both announcements; rows of {year} whose "
    "donor is {donor}, or in the global fund {global_donor}.",
    "Zero rows stand for countries that the second announcement names but whose funds have no "
    "recorded contribution of the donor in {year}.",
)


def build_table_notes(
    spark: SparkSession, caption: Caption, scope: Scope, run_date: date
) -> DataFrame:
    """Build the title and footnotes for a presentation table."""
    title, source, method = (
        template.format(**asdict(scope)) for template in astuple(caption)
    )
    items = {
        "Title": title,
        "Run date": format_long_date(run_date),
        "Source": source,
        "Method": method,
    }
    return _build_item_listing(
        _create_single_row_df(spark), items | {"Caveat": ATTRIBUTION_CAVEAT}
    )


def _get_provenance_items(provenance: Provenance) -> dict[str, Column | str]:
    return {
        "Run time": format_timestamp(provenance.run_time),
        "Contribution source": provenance.contribution_source,
        "Project source": provenance.project_source,
    }


def _describe_donor_filter(donor: str, year: int) -> str:
    return f"Contributions of {year} whose donor, without padding, is {donor}."


def _create_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _build_item_listing(
    single_row_df: DataFrame, items: Mapping[str, Column | str]
) -> DataFrame:
    return unpivot_metrics(
        single_row_df, "item", {name: F.lit(value) for name, value in items.items()}
    )
