"""Publish models with their predictions and evaluation metrics, and load published models."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from commonpot.sinks.releases import Release, publishing, run_concurrently

PREDICTIONS = "predictions"
EVALUATION = "evaluation"


def publish_model(
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> Release:
    """Publish the model, its `predictions` and an `evaluation` computed from the saved predictions."""
    with publishing(predictions.sparkSession, output_dir) as draft:
        write_tasks = [
            lambda: draft.write(
                EVALUATION, evaluate_fn(draft.write(PREDICTIONS, predictions))
            )
        ]
        if model is not None:
            model_path = draft.reserve("model")
            draft.details["model"] = model_path.removeprefix(f"{output_dir}/")
            write_tasks.append(partial(model.save, model_path))
        run_concurrently(draft.spark, *write_tasks)
    return draft


def load_model(release: Release) -> PipelineModel | None:
    """Load a release's model, or return None if there was no training data."""
    relative_path = release.details.get("model")
    return (
        PipelineModel.load(f"{release.folder}/{relative_path}")
        if relative_path
        else None
    )
