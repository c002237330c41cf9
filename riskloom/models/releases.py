"""Lineage from decisions to the model versions that produced them, each stored at ``<folder>/<version>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import ArtifactError
from riskloom.models.artifacts import RECORD, read_record
from riskloom.sources.files import exists
from riskloom.sources.tables import empty_table

_TRAINING_METADATA_SCHEMA = (
    "model_version string, training_records bigint, risk_score_formula string, pd_is_calibrated boolean, "
    "model_class string, model_solver string"
)


def with_training_metadata(decisions_df: DataFrame, folder: str) -> DataFrame:
    """Join training metadata to stored decisions on ``model_version``. Raise if a version has no training record."""
    spark = decisions_df.sparkSession
    versions = [
        version
        for (version,) in decisions_df.select("model_version").distinct().collect()
    ]
    for version in versions:
        version_dir = f"{folder}/{version}"
        if (
            not exists(spark, f"{version_dir}/{RECORD}")
            or read_record(spark, version_dir)["model_version"] != version
        ):
            raise ArtifactError(
                f"the training record of model version {version} is missing from {folder}"
            )
    paths = [f"{folder}/{version}/{RECORD}" for version in versions]
    metadata_df = (
        spark.read.json(paths, _TRAINING_METADATA_SCHEMA)
        if paths
        else empty_table(spark, _TRAINING_METADATA_SCHEMA)
    )
    return decisions_df.join(F.broadcast(metadata_df), "model_version").select(
        *decisions_df.columns, *metadata_df.columns[1:]
    )
