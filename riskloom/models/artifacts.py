"""Production model artifacts: the fitted preprocessing, the classifier and the training record."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ArtifactError
from riskloom.functions.policy import RISK_SCORE_FORMULA
from riskloom.models.encoding import PREPROCESSING, Encoding
from riskloom.models.learners import Learner, Logistic, Model, predict
from riskloom.models.matrix import FeatureMatrix
from riskloom.models.split import TEST_SIZE
from riskloom.operators.reshape import with_optimiser_barrier
from riskloom.runtime import run_concurrently
from riskloom.sources.datasets import LABEL, Dataset
from riskloom.sources.files import exists, read_document, write_document

MODEL_VERSION = "1.0.0"
PRODUCTION_LEARNER = Logistic()

MODEL, RECORD = "model", "training_record"
ARTIFACT_PARTS = (PREPROCESSING, MODEL, RECORD)

CALIBRATION_NOTE = (
    "The PD is the model's raw output. It ranks applicants, but has not been held against later outcomes; "
    "recalibrate it before using it for pricing or provisions."
)

# Required training record fields and their Spark SQL types.
RECORD_FIELDS = {
    "model_name": "string",
    "model_version": "string",
    "dataset_records": "bigint",
    "excluded_records": "bigint",
    "training_records": "bigint",
    "test_records": "bigint",
    "feature_count": "int",
    "numerical_feature_count": "int",
    "categorical_feature_count": "int",
    "processed_feature_count": "int",
    "random_state": "int",
    "test_size": "double",
    "pd_is_calibrated": "boolean",
    "model_n_iter": "int",
    "model_converged": "boolean",
}

_JSON_TYPES = {
    "string": str,
    "bigint": int,
    "int": int,
    "double": float,
    "boolean": bool,
}
_SPARK_ERRORS = (Py4JError, PySparkException)


@dataclass(frozen=True)
class ModelBundle:
    encoding: Encoding
    model: Model
    record: Mapping[str, Any]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        dataset: Dataset,
        learner: Learner = PRODUCTION_LEARNER,
        version: str = MODEL_VERSION,
        test_size: float = TEST_SIZE,
        rationale: str | None = None,
    ) -> ModelBundle:
        """Fit the preprocessing and model on the training split of ``df``. ``rationale`` explains the learner choice."""
        matrix = FeatureMatrix.prepare(df, dataset, test_size)
        model, num_rows = run_concurrently(
            df.sparkSession, [partial(matrix.fit, learner), df.count]
        )
        split = matrix.split
        is_iterative = isinstance(learner, Logistic)
        iterations = (
            model.summary.totalIterations if is_iterative else model.getNumTrees
        )
        record = {
            "model_name": learner.title,
            "model_version": version,
            "model_class": f"{type(model).__module__}.{type(model).__name__}",
            "model_solver": learner.solver,
            "model_settings": asdict(learner),
            "model_rationale": rationale
            or f"{learner.title} was chosen because {learner.strengths}.",
            "model_n_iter": iterations,
            "model_converged": not is_iterative or iterations < learner.max_iterations,
            "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "dataset": dataset.name,
            "dataset_records": num_rows,
            "excluded_records": num_rows - split.train_rows - split.test_rows,
            "training_records": split.train_rows,
            "test_records": split.test_rows,
            "random_state": split.seed,
            "test_size": float(test_size),
            "target": LABEL,
            "target_classes": sorted(split.sizes),
            "feature_count": len(dataset.features),
            "numerical_feature_count": len(dataset.numerical),
            "categorical_feature_count": len(dataset.categorical),
            "processed_feature_count": matrix.encoding.width,
            "risk_score_formula": RISK_SCORE_FORMULA,
            "pd_is_calibrated": False,
            "calibration_note": CALIBRATION_NOTE,
        }
        return cls(matrix.encoding, model, record)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelBundle:
        """Load a saved bundle, rejecting artifacts that are incomplete, malformed or from different training runs."""
        missing = [
            part for part in ARTIFACT_PARTS if not exists(spark, f"{folder}/{part}")
        ]
        if missing:
            raise ArtifactError(f"missing from {folder}: {', '.join(missing)}")
        readers = (_read_encoding, _read_model, read_record)
        bundle = cls(
            *run_concurrently(
                spark, [partial(reader, spark, folder) for reader in readers]
            )
        )
        bundle._require_compatible()
        if bundle.record.get("fingerprint") != bundle._fingerprint():
            raise ArtifactError(
                f"the parts in {folder} do not come from the same training"
            )
        return bundle

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the three artifacts in ``folder``. The record is written last so a partial save cannot be loaded."""
        self._require_compatible()
        try:
            run_concurrently(
                spark,
                [
                    partial(self.encoding.save, folder),
                    partial(self.model.write().overwrite().save, f"{folder}/{MODEL}"),
                ],
            )
            write_document(
                spark,
                f"{folder}/{RECORD}",
                {**self.record, "fingerprint": self._fingerprint()},
            )
        except _SPARK_ERRORS as error:
            raise ArtifactError(f"could not save the model to {folder}") from error

    def score(
        self, df: DataFrame, row_id: str, output_column: str = "estimated_pd"
    ) -> DataFrame:
        """Add the probability of default without refitting. It is null for rows with a missing feature."""
        scored = predict(self.model, self.encoding.encode(df, row_id), output_column)
        return scored.select(
            *df.columns,
            with_optimiser_barrier(
                F.when(self.encoding.is_complete(), F.col(output_column))
            ).alias(output_column),
        )

    def _require_compatible(self) -> None:
        if not isinstance(self.model, Model):
            raise ArtifactError(f"a {type(self.model).__name__} gives no probabilities")
        if self.model.numFeatures != self.encoding.width:
            raise ArtifactError(
                f"the model's input width is {self.model.numFeatures}, "
                f"but the preprocessing's output width is {self.encoding.width}"
            )

    def _fingerprint(self) -> str:
        return hashlib.sha256(
            f"{self.model.uid} {self.encoding.fingerprint()}".encode()
        ).hexdigest()


def read_training_record(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved training record as a single-row DataFrame."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
    )
    return spark.read.json(f"{folder}/{RECORD}", schema=schema, mode="FAILFAST")


def _read_encoding(spark: SparkSession, folder: str) -> Encoding:
    try:
        return Encoding.load(spark, folder)
    except (ValueError, KeyError, TypeError, AttributeError, *_SPARK_ERRORS) as error:
        raise ArtifactError(f"malformed preprocessing in {folder}") from error


def _read_model(spark: SparkSession, folder: str) -> Model:
    try:
        class_name = read_document(spark, f"{folder}/{MODEL}/metadata")["class"].rsplit(
            ".", 1
        )[-1]
        model_class = getattr(classification, class_name, object)
        if not issubclass(model_class, Model):
            raise ArtifactError(f"a {class_name} gives no probabilities")
        return model_class.load(f"{folder}/{MODEL}")
    except (ValueError, KeyError, *_SPARK_ERRORS) as error:
        raise ArtifactError(f"malformed model in {folder}") from error


def read_record(spark: SparkSession, folder: str) -> dict[str, Any]:
    try:
        record = read_document(spark, f"{folder}/{RECORD}")
    except (ValueError, *_SPARK_ERRORS) as error:
        raise ArtifactError(
            f"malformed training record in {folder}: not one readable JSON object"
        ) from error
    invalid_fields = [
        name
        for name, data_type in RECORD_FIELDS.items()
        if type(record.get(name)) is not _JSON_TYPES[data_type]
    ]
    if invalid_fields:
        raise ArtifactError(
            f"malformed training record in {folder}: absent or mistyped {', '.join(invalid_fields)}"
        )
    return record
