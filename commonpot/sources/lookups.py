"""Built-in lookup tables for the default donor, for users who do not supply their own."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commonpot import schemas
from commonpot.functions.text import REGIONAL_MARKERS
from commonpot.operators.announcements import FIRST_ANNOUNCEMENT, SECOND_ANNOUNCEMENT

# The dates of the donor's two public announcements, and the countries listed in each.
FIRST_ANNOUNCEMENT_DATE = date(2025, 12, 29)
FIRST_ANNOUNCEMENT_COUNTRIES = (
    "Guatemala",
    "Honduras",
    "El Salvador",
    "Ukraine",
    "Haiti",
    "Nigeria",
    "Ethiopia",
    "South Sudan",
    "Mozambique",
    "Myanmar",
    "DRC",
    "Sudan",
    "Bangladesh",
    "Syria",
    "Uganda",
    "Kenya",
    "Chad",
)
SECOND_ANNOUNCEMENT_DATE = date(2026, 5, 14)
SECOND_ANNOUNCEMENT_COUNTRIES = (
    "Bangladesh",
    "Myanmar",
    "Central African Republic",
    "Chad",
    "Colombia",
    "DRC",
    "El Salvador",
    "Ethiopia",
    "Guatemala",
    "Haiti",
    "Honduras",
    "Kenya",
    "Lebanon",
    "Mozambique",
    "Nigeria",
    "South Sudan",
    "Sudan",
    "Syria",
    "Uganda",
    "Ukraine",
    "Venezuela",
)

# Country name aliases for the feeds, the choropleth map and the boundary data.
ALIASES = {
    "country": {
        "Burma": "Myanmar",
        "Democratic Republic of the Congo": "DRC",
        "Congo, Democratic Republic of the": "DRC",
    },
    "choropleth": {"DRC": "Democratic Republic of the Congo"},
    "boundary": {"DRC": "Dem. Rep. Congo"},
}

# Each rule is (match field, match values, note). Later rules take precedence.
NOTE_RULES = (
    (
        "country",
        ("Central African Republic", "Lebanon", "Venezuela"),
        "Added by the second announcement; no contribution matched so far.",
    ),
    ("country", ("Myanmar",), "The second announcement calls it Burma."),
    ("fund_names", REGIONAL_MARKERS, "Served by a regional fund."),
)


def build_announcement_table(
    spark: SparkSession,
    countries: Iterable[str],
    announcement: str,
    announcement_date: date,
) -> DataFrame:
    """Build the announcements table for one announcement, with one row per country."""
    records = [(country, announcement, announcement_date) for country in countries]
    return spark.createDataFrame(records, schemas.to_ddl(schemas.ANNOUNCEMENTS))


def build_alias_table(
    spark: SparkSession, aliases_by_kind: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Build the aliases table from each kind's mapping of aliases to canonical names."""
    records = [
        (alias, kind, canonical)
        for kind, aliases in aliases_by_kind.items()
        for alias, canonical in aliases.items()
    ]
    return spark.createDataFrame(records, schemas.to_ddl(schemas.ALIASES))


@dataclass(frozen=True)
class BuiltInLookups:
    """The built-in lookups as DataFrames, with the same property names as `Tables`."""

    spark: SparkSession

    @property
    def announcements(self) -> DataFrame:
        """One row per country and announcement."""
        first_df = build_announcement_table(
            self.spark,
            FIRST_ANNOUNCEMENT_COUNTRIES,
            FIRST_ANNOUNCEMENT,
            FIRST_ANNOUNCEMENT_DATE,
        )
        return first_df.union(
            build_announcement_table(
                self.spark,
                SECOND_ANNOUNCEMENT_COUNTRIES,
                SECOND_ANNOUNCEMENT,
                SECOND_ANNOUNCEMENT_DATE,
            )
        )

    @property
    def aliases(self) -> DataFrame:
        """One row per name alias and kind."""
        return build_alias_table(self.spark, ALIASES)

    @property
    def note_rules(self) -> DataFrame:
        """One row per rule and match value, with sequential rule IDs."""
        rules = (
            (field, value, note)
            for field, values, note in NOTE_RULES
            for value in values
        )
        records = [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]
        return self.spark.createDataFrame(records, schemas.to_ddl(schemas.NOTE_RULES))
