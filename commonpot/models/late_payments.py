"""Predict the risk that a pledge is not paid in full on time, using features known at pledge time.

All features are categorical, so pledges are pre-aggregated by features and label. The logistic
regression iterates over these count-weighted rows instead of the individual contributions.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.models.store import publish_model
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_not_null, with_donor
from commonpot.schemas import TIMESTAMP_TYPE
from commonpot.sinks.releases import Release

PAYMENT_DEADLINE_DAYS = 90

# The default risk score when there is no training data.
DECISION_THRESHOLD = 0.5

FEATURE_BUCKETS = 2**15

# Ridge penalty in units of pledges; shrinks donors with few pledges toward the baseline risk.
SHRINKAGE = 2.0

_FEATURES = ["donor", "size_band", "pledge_month", "is_transfer"]


def is_late() -> Column:
    """Return whether a pledge was not paid in full by the deadline; nulls count as late."""
    days_to_payment = F.datediff(
        F.col("paid_date").cast("date"), F.col("pledge_date").cast("date")
    )
    is_on_time = (F.col("paid_amt") >= F.col("pledge_amt")) & (
        days_to_payment <= PAYMENT_DEADLINE_DAYS
    )
    return ~F.coalesce(is_on_time, F.lit(False))


def train(contributions: DataFrame, before_year: int) -> PipelineModel | None:
    """Train on pledges made before `before_year`."""
    pledges = _filter_pledges(contributions).where(
        F.col("pledge_date") < _year_start(before_year)
    )
    examples = checkpoint(
        _with_features(pledges)
        .groupBy(*_FEATURES, is_late().cast("double").alias("label"))
        .count()
    )
    pledge_count = examples.agg(F.sum("count")).first()[0]
    if not pledge_count:
        return None
    stages = [
        FeatureHasher(
            inputCols=_FEATURES,
            categoricalCols=_FEATURES,
            outputCol="features",
            numFeatures=FEATURE_BUCKETS,
        ),
        LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=SHRINKAGE / pledge_count,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel | None, pledges: DataFrame) -> DataFrame:
    """Add the `late_risk` probability. A pledge's own payment data is not a feature."""
    if model is None:
        return pledges.withColumn("late_risk", F.lit(DECISION_THRESHOLD))
    risk = vector_to_array(F.col("probability"))[1].alias("late_risk")
    return model.transform(_with_features(pledges)).select(*pledges.columns, risk)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC on labelled pledges; it is null unless both classes are present."""
    labelled = filter_not_null(predictions, "was_late").withColumn(
        "label", F.col("was_late").cast("double")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="late_risk", numBins=0
    ).evaluate(labelled)
    has_both_classes = F.bool_or("was_late") & ~F.bool_and("was_late")
    return labelled.agg(
        F.count("*").alias("held_out_rows"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def publish(contributions: DataFrame, output_dir: str, year: int) -> Release:
    """Train on pledges before `year - 1`, score those from then on and publish the results.

    `was_late` is set only for the held-out year, `year - 1`; later pledges may not be due yet.
    """
    model = train(contributions, year - 1)
    recent_pledges = _filter_pledges(contributions).where(
        F.col("pledge_date") >= _year_start(year - 1)
    )
    predictions = score(model, recent_pledges).select(
        "contribution_code",
        "donor_name",
        "pledge_date",
        F.when(F.col("pledge_date") < _year_start(year), is_late()).alias("was_late"),
        "late_risk",
    )
    return publish_model(model, predictions, evaluate, output_dir)


def _filter_pledges(contributions: DataFrame) -> DataFrame:
    return contributions.where(F.col("pledge_amt") > 0)


def _year_start(year: int) -> Column:
    return F.lit(f"{year:04d}-01-01").cast(TIMESTAMP_TYPE)


def _with_features(pledges: DataFrame) -> DataFrame:
    """Add the donor, amount bin (half an order of magnitude wide), month and transfer flag."""
    return with_donor(pledges).withColumns(
        {
            "size_band": F.floor(F.log10("pledge_amt") * 2),
            "pledge_month": F.month("pledge_date"),
            "is_transfer": F.col("source_fund_id").isNotNull(),
        }
    )
