"""Versioned model storage. Each save adds a version; earlier versions are retained for comparison or rollback."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from flightops.functions.clock import resolve_timestamp
from flightops.sources.storage import StoragePath


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> str:
    """Save ``model`` as the latest version and return its path. The version is visible only once fully written."""
    base_path = StoragePath(spark, location)
    version = f"v{resolve_timestamp():%Y%m%dT%H%M%S%f}"
    staging_path = base_path / f"draft-{version}"
    model.write().session(spark).save(str(staging_path))
    staging_path.move_to(base_path / version)
    return str(base_path / version)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest model version from ``location``."""
    versions = StoragePath(spark, location).glob("v[0-9]*")
    if not versions:
        raise FileNotFoundError(f"no model in {location}")
    return PipelineModel.read().session(spark).load(str(versions[-1]))
