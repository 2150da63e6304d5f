"""Queries that ingest and validate the downloaded feed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.jobs import ingest, validation
from commonpot.plans import feed_health
from commonpot.sources.csv_feed import REQUIRED_FIELDS
from commonpot.sources.downloads import CONTRIBUTION, EXTRA_FIELDS, PROJECT
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def ingest_contribution_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all valid contribution CSV files and return the typed records."""
    downloads = Tables(spark, data_dir).csv_downloads
    release = ingest.load_csv(
        downloads, CONTRIBUTION, resolve_output_folder(spark, out_dir)
    )
    return release.table(ingest.RECORDS).drop(EXTRA_FIELDS)


def ingest_project_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all valid project CSV files and return the required fields, summaries and remarks."""
    downloads = Tables(spark, data_dir).csv_downloads
    release = ingest.load_csv(downloads, PROJECT, resolve_output_folder(spark, out_dir))
    required_cols = list(schemas.PROJECTS)[:REQUIRED_FIELDS]
    return release.table(ingest.RECORDS).select(
        "file_id", *required_cols, "project_summary", _remarks_column()
    )


def ingest_global_contribution_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all valid global-fund contribution XML files and return flattened, typed records."""
    downloads = Tables(spark, data_dir).xml_downloads
    release = ingest.load_contribution_xml(
        downloads, resolve_output_folder(spark, out_dir)
    )
    return release.table(ingest.RECORDS).drop("feed_year")


def ingest_global_project_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all valid global-fund project XML files and return typed records with remarks."""
    downloads = Tables(spark, data_dir).xml_downloads
    release = ingest.load_project_xml(downloads, resolve_output_folder(spark, out_dir))
    return (
        release.table(ingest.RECORDS).select("*", _remarks_column()).drop(EXTRA_FIELDS)
    )


def download_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a validation result per file, so a failed download is not mistaken for a small feed."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    release = validation.validate_downloads(
        tables.csv_downloads, tables.xml_downloads, output_dir
    )
    return release.table(validation.VALIDATION_RESULTS)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header names in the CSV feeds and when each was first and last seen."""
    return feed_health.detect_schema_drift(Tables(spark, data_dir).csv_downloads)


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers and timestamps in the XML contributions that are present but fail to parse."""
    return feed_health.count_coercion_losses(Tables(spark, data_dir).xml_downloads)


def _remarks_column() -> Column:
    return F.try_element_at(EXTRA_FIELDS, F.lit("Remarks")).alias("remarks")
