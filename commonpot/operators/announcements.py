"""Flag the countries listed in the donor's two public announcements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_ANNOUNCEMENT = "first"
SECOND_ANNOUNCEMENT = "second"


def announcement_flag_aggs() -> list[Column]:
    """Return aggregate expressions for a country's `in_first` and `in_second` flags."""
    return [
        F.bool_or(F.col("announcement") == FIRST_ANNOUNCEMENT).alias("in_first"),
        F.bool_or(F.col("announcement") == SECOND_ANNOUNCEMENT).alias("in_second"),
    ]


def get_announced_countries(announcements: DataFrame) -> DataFrame:
    """Return one row per announced `country`, with `in_first` and `in_second`."""
    return announcements.groupBy("country").agg(*announcement_flag_aggs())


def with_announcement_flags(df: DataFrame, announcements: DataFrame) -> DataFrame:
    """Add `in_first` and `in_second` for each row's `country`, false where it is not listed."""
    flagged = df.join(get_announced_countries(announcements), "country", "left")
    return flagged.fillna(False, ["in_first", "in_second"])
