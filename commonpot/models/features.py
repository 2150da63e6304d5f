"""Features shared by multiple models."""

from pyspark.sql import DataFrame

from commonpot.functions.text import words
from commonpot.operators.scaling import repartition_scan

TEXT_COLUMNS = ("project_title", "project_summary")


def with_words(projects: DataFrame) -> DataFrame:
    """Tokenize each project's title and summary into a `words` column."""
    return repartition_scan(projects).withColumn("words", words(*TEXT_COLUMNS))
