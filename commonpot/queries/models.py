"""Prediction queries. Each trains a model and publishes it with an evaluation metric."""

from pyspark.sql import DataFrame, SparkSession

from commonpot.models import budgets, late_payments, sectors, topics
from commonpot.models.store import PREDICTIONS
from commonpot.operators.linking import get_linked_projects
from commonpot.settings import DEFAULT_SCOPE, Scope
from commonpot.sources.tables import Tables
from commonpot.storage import resolve_output_folder


def project_sector_classifier(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict a sector for the report year's projects and for all unlabelled projects."""
    projects = Tables(spark, data_dir).projects
    folder = resolve_output_folder(spark, out_dir)
    return sectors.publish(projects, folder, scope.year).table(PREDICTIONS)


def project_budget_model(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict budgets for the report year's projects and flag actual budgets that are outliers."""
    projects = Tables(spark, data_dir).projects
    folder = resolve_output_folder(spark, out_dir)
    return budgets.publish(projects, folder, scope.year).table(PREDICTIONS)


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the risk that a pledge is not paid in full within 90 days.

    Pledges from the report year and the prior year are scored.
    """
    contributions = Tables(spark, data_dir).contributions
    folder = resolve_output_folder(spark, out_dir)
    return late_payments.publish(contributions, folder, scope.year).table(PREDICTIONS)


def activity_topics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each supported fund's project topics for the report year, with their top terms."""
    tables = Tables(spark, data_dir)
    linked_projects = get_linked_projects(tables.projects, tables.contributions, scope)
    release = topics.publish(linked_projects, resolve_output_folder(spark, out_dir))
    return topics.topics_by_fund(release.table(PREDICTIONS))
