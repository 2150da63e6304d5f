"""Predict project budgets and flag outliers.

The model is linear in the log of the budget, so feature effects are multiplicative. It has few
enough features to be solved exactly in one pass over the data.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.models.store import publish_model
from commonpot.operators.linking import FUND_ID
from commonpot.operators.selection import filter_allocation_year
from commonpot.sinks.releases import Release

# A budget is an outlier if it is above or below the prediction by more than this factor.
OUTLIER_FACTOR = 10

FEATURE_BUCKETS = 1024

# The categories are collinear with the intercept; a small ridge penalty keeps the solution unique.
RIDGE_PENALTY = 1e-3

# Predictions are clipped to this range so they fit in a money column even for extreme inputs.
_LOG_RANGE = (math.log(0.01), math.log(1e18))

_CATEGORICAL_FEATURES = ["organization_type", "sector_name", FUND_ID, "known_sizes"]
_SIZE_FEATURES = ["log_people", "log_days"]


def train(projects: DataFrame, before_year: int) -> PipelineModel | None:
    """Train on projects with a positive budget allocated before `before_year`."""
    examples = projects.where(
        (F.col("allocation_year") < before_year) & (F.col("budget") > 0)
    )
    if examples.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES + _SIZE_FEATURES,
            categoricalCols=_CATEGORICAL_FEATURES,
            outputCol="features",
            numFeatures=FEATURE_BUCKETS,
        ),
        GeneralizedLinearRegression(family="gaussian", regParam=RIDGE_PENALTY),
    ]
    return Pipeline(stages=stages).fit(
        _with_size_features(examples).withColumn("label", F.log("budget"))
    )


def score(model: PipelineModel | None, projects: DataFrame) -> DataFrame:
    """Add `expected_budget` and the `is_unusual` outlier flag. The actual budget is not a feature."""
    if model is None:
        scored = projects.withColumn("expected_budget", F.lit(None).cast("double"))
    else:
        log_min, log_max = (F.lit(bound) for bound in _LOG_RANGE)
        scored = model.transform(_with_size_features(projects)).select(
            *projects.columns,
            F.exp(F.least(F.greatest("prediction", log_min), log_max)).alias(
                "expected_budget"
            ),
        )
    budget = F.col("budget")
    expected = F.col("expected_budget")
    is_outlier = (budget > expected * OUTLIER_FACTOR) | (
        budget < expected / OUTLIER_FACTOR
    )
    return scored.withColumn("is_unusual", F.coalesce(is_outlier, F.lit(False)))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute log error and the outlier count on held-out projects."""
    abs_log_error = F.abs(F.log(F.col("budget") / F.col("expected_budget")))
    return predictions.where(F.col("budget") > 0).agg(
        F.count("*").alias("held_out_rows"),
        F.percentile_approx(abs_log_error, 0.5).alias("median_log_error"),
        F.count_if("is_unusual").alias("unusual_rows"),
    )


def publish(projects: DataFrame, output_dir: str, year: int) -> Release:
    """Train on the years before `year`, score that year's budgets and publish the results."""
    model = train(projects, year)
    predictions = score(model, filter_allocation_year(projects, year)).select(
        "chf_project_code", FUND_ID, "budget", "expected_budget", "is_unusual"
    )
    return publish_model(model, predictions, evaluate, output_dir)


def _with_size_features(projects: DataFrame) -> DataFrame:
    """Add log beneficiary count, log duration and a category indicating which are non-null."""
    log_people = F.log("beneficiaries")
    log_days = F.log(F.datediff("end_date", "start_date") + 1)
    return projects.withColumns(
        {
            "log_people": F.zeroifnull(log_people),
            "log_days": F.zeroifnull(log_days),
            "known_sizes": F.concat_ws(
                "+",
                F.when(log_people.isNotNull(), "people"),
                F.when(log_days.isNotNull(), "days"),
            ),
        }
    )
