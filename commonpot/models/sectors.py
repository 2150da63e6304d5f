"""Predict a project's sector from its title and summary.

Naive Bayes on hashed word counts is trained in one aggregation, needs no vocabulary, and its size
does not depend on the number of projects. The complement variant (Rennie et al., 2003) is used
because smoothing over empty hash buckets biases the multinomial variant against small sectors.
"""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.models.features import TEXT_COLUMNS, with_words
from commonpot.models.store import publish_model
from commonpot.operators.selection import filter_not_null, filter_allocation_year
from commonpot.sinks.releases import Release

WORD_BUCKETS = 2**16


def train(projects: DataFrame, before_year: int) -> PipelineModel | None:
    """Train on projects with a non-null sector allocated before `before_year`."""
    prior_projects = projects.where(F.col("allocation_year") < before_year)
    examples = filter_not_null(prior_projects, "sector_name").select(
        "sector_name", *TEXT_COLUMNS
    )
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="sector_name", outputCol="label").fit(
        examples
    )
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
        NaiveBayes(modelType="complement", probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_sector",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(with_words(examples)))


def score(model: PipelineModel | None, projects: DataFrame) -> DataFrame:
    """Add `predicted_sector`, based only on the title and summary."""
    if model is None:
        return projects.withColumn("predicted_sector", F.lit(None).cast("string"))
    return model.transform(with_words(projects)).select(
        *projects.columns, "predicted_sector"
    )


def evaluate(predictions: DataFrame, year: int) -> DataFrame:
    """Compute accuracy on the held-out year's projects that have a sector."""
    is_correct = F.col("predicted_sector") == F.col("sector_name")
    return filter_not_null(
        filter_allocation_year(predictions, year), "sector_name"
    ).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def publish(projects: DataFrame, output_dir: str, year: int) -> Release:
    """Train on the years before `year`; publish predictions for that year and for missing sectors."""
    model = train(projects, year)
    projects_to_score = projects.where(
        (F.col("allocation_year") == year) | F.col("sector_name").isNull()
    )
    predictions = score(model, projects_to_score).select(
        "chf_project_code", "allocation_year", "sector_name", "predicted_sector"
    )
    return publish_model(model, predictions, partial(evaluate, year=year), output_dir)
