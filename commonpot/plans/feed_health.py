"""Data quality checks on downloaded files: validation, schema drift and coercion failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.coercion import coerce
from commonpot.operators.scaling import prepare_lookup
from commonpot.operators.selection import filter_not_null
from commonpot.operators.totals import union_by_name
from commonpot.sources import csv_feed, xml_feed
from commonpot.sources.downloads import CONTRIBUTION, OK, of_feed

VERDICT_COLUMNS = [
    "file_format",
    "file_id",
    "verdict",
    "record_count",
    "overlong_count",
]


def inspect_downloads(csv_downloads: DataFrame, xml_downloads: DataFrame) -> DataFrame:
    """Validate each file and return its verdict and record counts.

    `digest` is set only for valid files, and `body` is retained only for invalid ones.
    """
    files = union_by_name(
        csv_feed.inspect(csv_downloads).withColumn("file_format", F.lit("csv")),
        xml_feed.inspect(xml_downloads).withColumn("file_format", F.lit("xml")),
    ).fillna(0, ["overlong_count"])
    is_valid = F.col("verdict") == OK
    return files.withColumns(
        {
            "digest": F.when(is_valid, F.sha2("body", 256)),
            "body": F.when(~is_valid, F.col("body")),
        }
    )


def flag_duplicate_downloads(verdicts: DataFrame) -> DataFrame:
    """Flag duplicates with `same_as_file_id`, the first valid file of the same format and body."""
    content_keys = ["file_format", "digest"]
    duplicates = (
        filter_not_null(verdicts, "digest")
        .groupBy(*content_keys)
        .agg(F.min("file_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    original_file_id = F.when(F.col("first_id") < F.col("file_id"), F.col("first_id"))
    return verdicts.join(prepare_lookup(duplicates), content_keys, "left").select(
        *VERDICT_COLUMNS, original_file_id.alias("same_as_file_id")
    )


def detect_schema_drift(csv_downloads: DataFrame) -> DataFrame:
    """Count each feed's complete files per header field, with first and last seen timestamps.

    An empty sentinel field name is added to every file to get the feed's total in the same scan.
    """
    is_complete = F.col("verdict").isin(OK, "missing_column")
    field_stats = (
        csv_feed.with_verdict(csv_downloads)
        .withColumn(
            "field_name",
            F.explode(F.when(is_complete, F.array_union("header", F.lit([""])))),
        )
        .groupBy("feed", "field_name")
        .agg(
            F.count("*").alias("files_with"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return (
        field_stats.withColumn(
            "all_files", F.max("files_with").over(Window.partitionBy("feed"))
        )
        .where(F.col("field_name") != "")
        .select(
            "feed",
            "field_name",
            F.array_contains(csv_feed.required_names(), F.col("field_name")).alias(
                "is_required"
            ),
            "files_with",
            (F.col("all_files") - F.col("files_with")).alias("files_without"),
            "first_seen",
            "last_seen",
        )
    )


def count_coercion_losses(xml_downloads: DataFrame) -> DataFrame:
    """Count values coerced to null in each numeric and date/time field of the XML contributions."""
    layout = xml_feed.CONTRIBUTIONS
    fields = [field for field in layout.fields if field.data_type != "string"]
    entries = xml_feed.text_entries(of_feed(xml_downloads, CONTRIBUTION), layout)
    records = entries.where(F.col("reason").isNull()).withColumns(
        {
            f"{field.column}_lost": F.when(
                coerce(field.column, field.data_type).isNull(), F.col(field.column)
            )
            for field in fields
        }
    )
    field_stats = (
        F.struct(
            F.lit(field.source.rpartition("/")[2]).alias("field_name"),
            (F.count("*") - F.count(field.column)).alias("missing_count"),
            (F.count(field.column) - F.count(f"{field.column}_lost")).alias(
                "parsed_count"
            ),
            F.count(f"{field.column}_lost").alias("lost_count"),
            F.min(f"{field.column}_lost").alias("smallest_lost"),
        )
        for field in fields
    )
    return records.agg(F.array(*field_stats).alias("tallies")).select(
        F.inline("tallies")
    )
