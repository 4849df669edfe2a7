"""Model persistence. Fitted models have few parameters, so they are saved as JSON for later jobs to score with."""

from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from starmart.sources.files import Folder

_MODEL_FILE = "model.json"

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Atomically publish ``model`` as the current model at ``path``."""
    Folder(spark, path).publish_json(_MODEL_FILE, asdict(model))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the current model at ``path`` as an instance of ``model_class``."""
    parameters = Folder(spark, path).read_json(_MODEL_FILE)
    if parameters is None:
        raise FileNotFoundError(f"no stored model at {path}")
    return model_class(**parameters)
