"""Tests for saving, loading and serving the production model."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector

from riskloom.errors import ArtifactError, InputError
from riskloom.models.artifacts import ARTIFACT_PARTS, ModelBundle, read_training_record
from riskloom.models.encoding import FeatureScale
from riskloom.models.learners import Forest
from riskloom.models.releases import with_training_metadata
from riskloom.plans.inputs import read_feature_matrix
from riskloom.plans.serving import jobs
from riskloom.plans.statements import render_statement
from riskloom.sources.datasets import CREDIT_CASES
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.support import create_df, to_indexed_pandas, run_sql


@pytest.fixture(scope="module")
def bundle(spark, model_dir):
    return ModelBundle.load(spark, model_dir)


@pytest.fixture(scope="module")
def valid_requests(small_dir, bundle):
    """Return the valid requests with their encoded ``vector`` and probability ``p``, computed without Spark."""
    valid_ids_sql = f"SELECT request_id FROM ({render_statement('validate_requests')}) WHERE is_valid"
    query = f"SELECT * FROM ({render_statement('project_request_payloads')}) WHERE request_id IN ({valid_ids_sql})"
    pdf = run_sql(query, small_dir).to_pandas().set_index("request_id").sort_index()
    scaled_features = [
        (pdf[name] - scale.mean) / scale.deviation
        for name, scale in bundle.encoding.scales.items()
    ]
    vectors = np.column_stack(
        scaled_features
        + [pdf[code.feature] == code.code for code in bundle.encoding.listed]
    )
    log_odds = vectors @ bundle.model.coefficients.toArray() + bundle.model.intercept
    return pdf.assign(vector=list(vectors), p=brute_force.sigmoid(log_odds))


def copy_model_excluding(model_dir, target_dir, *excluded_parts):
    shutil.copytree(
        model_dir,
        target_dir,
        ignore=lambda folder, names: excluded_parts if folder == model_dir else (),
    )


def test_training_record_contains_expected_metadata(
    spark, small_dir, model_dir, bundle
):
    cases = pd.read_parquet(f"{small_dir}/credit_cases.parquet")
    usable = cases.dropna().query("defaulted in (0, 1)")
    record = read_training_record(spark, model_dir).first()
    assert (record.dataset_records, record.excluded_records) == (
        len(cases),
        len(cases) - len(usable),
    )
    assert record.test_records == sum(
        round(size / 5) for size in usable.defaulted.value_counts()
    )
    assert record.training_records == len(usable) - record.test_records
    assert record.processed_feature_count == bundle.model.numFeatures
    assert record.model_converged and 0 < record.model_n_iter < 1000
    assert (bundle.record["target"], bundle.record["target_classes"]) == (
        "defaulted",
        [0, 1],
    )
    assert bundle.record["model_class"].endswith("LogisticRegressionModel")
    assert bundle.record["model_solver"] == "L-BFGS"
    assert all(
        bundle.record[name]
        for name in ("risk_score_formula", "calibration_note", "model_rationale")
    )


def test_reloaded_model_predicts_same_probabilities(spark, awkward_dir):
    actual = jobs.reload_model_artifacts(spark, awkward_dir).toPandas()
    complete_cases = pd.read_parquet(f"{awkward_dir}/credit_cases.parquet").dropna(
        subset=CREDIT_CASES.features
    )
    assert sorted(actual.case_id) == sorted(complete_cases.case_id)
    assert list(actual.estimated_pd) == list(actual.pd_before_save)
    assert list(actual.predicted_default) == list(actual.estimated_pd >= 0.5)


def test_saved_model_can_be_overwritten_with_different_model_type(
    spark, tiny_dir, model_dir, out
):
    copy_model_excluding(model_dir, out)
    assert (
        jobs.build_model_artifacts(spark, tiny_dir, out, Forest(trees=3))
        .first()
        .model_name
        == "Random Forest"
    )
    with pytest.raises(ArtifactError, match="logistic"):
        jobs.adverse_action_reasons(spark, tiny_dir, out)


def test_train_reports_missing_class(spark, tiny_dir):
    with pytest.raises(InputError, match="defaulted = 1"):
        ModelBundle.train(
            read_table(spark, tiny_dir, "credit_cases").where("defaulted = 0"),
            CREDIT_CASES,
        )


@pytest.mark.parametrize("part", ARTIFACT_PARTS)
def test_load_reports_missing_artifact(spark, model_dir, out, part):
    copy_model_excluding(model_dir, out, part)
    with pytest.raises(ArtifactError, match=f"missing from .*: {part}$"):
        ModelBundle.load(spark, out)


@pytest.mark.parametrize(
    "text",
    ["", '{"model_name": ', "[1]", json.dumps({"model_name": "Logistic Regression"})],
)
def test_load_rejects_malformed_training_record(spark, model_dir, tmp_path, text):
    artifact_dir = tmp_path / "model"
    copy_model_excluding(model_dir, artifact_dir, "training_record")
    (artifact_dir / "training_record").mkdir()
    (artifact_dir / "training_record" / "record.json").write_text(text)
    with pytest.raises(ArtifactError, match="malformed training record"):
        ModelBundle.load(spark, str(artifact_dir))


def test_load_rejects_non_probabilistic_model(spark, model_dir, out):
    copy_model_excluding(model_dir, out, "model")
    df = create_df(spark, "x array<double>, label int", [([0.0], 0), ([1.0], 1)])
    LinearSVC(maxIter=1).fit(df.withColumn("features", array_to_vector(df.x))).save(
        f"{out}/model"
    )
    with pytest.raises(ArtifactError, match="gives no probabilities"):
        ModelBundle.load(spark, out)


def test_load_rejects_encoding_from_different_training_run(
    spark, model_dir, bundle, out
):
    copy_model_excluding(model_dir, out)
    narrower = replace(bundle.encoding, scales={})
    rescaled = replace(
        bundle.encoding,
        scales=dict.fromkeys(bundle.encoding.scales, FeatureScale(0.0, 1.0)),
    )
    for encoding, expected_error in (
        (narrower, "input width"),
        (rescaled, "same training"),
    ):
        encoding.save(out)
        with pytest.raises(ArtifactError, match=expected_error):
            ModelBundle.load(spark, out)


def test_batch_scoring_is_idempotent_and_needs_no_training_data(
    spark, small_dir, model_dir, valid_requests, tmp_path, out
):
    for name in ("score_requests", "category_codes"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    jobs.batch_score_requests(spark, str(tmp_path), out, model_dir)
    actual = to_indexed_pandas(
        jobs.batch_score_requests(spark, str(tmp_path), out, model_dir), "request_id"
    )
    expected = (
        run_sql(render_statement("validate_requests"), small_dir)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
    )
    assert list(actual.error_count.items()) == list(expected.error_count.items())

    scored = actual[actual.status == "SCORED"]
    p = valid_requests.p
    np.testing.assert_allclose(scored.estimated_pd, p, atol=5.1e-7, rtol=0)
    np.testing.assert_allclose(scored.risk_score, (1 - p) * 100, atol=5.1e-5, rtol=0)
    assert list(scored.decision) == list(
        np.select([p < 0.2, p < 0.45], ["APPROVE", "MANUAL REVIEW"], "REJECT")
    )
    assert actual[actual.status == "INVALID"].iloc[:, 2:].isna().all(axis=None)
    quarantine = (
        pd.read_parquet(f"{out}/quarantine").set_index("request_id").sort_index()
    )
    assert list(map(list, quarantine.errors)) == list(
        map(list, expected.errors[~expected.is_valid])
    )
    assert len(list(tmp_path.glob("out/decisions/**/decision=*"))) == 3


def test_adverse_action_reasons_are_top_contributions(
    spark, small_dir, model_dir, bundle, valid_requests
):
    train = (
        read_feature_matrix(spark, small_dir, CREDIT_CASES)
        .rows.where("split_name = 'train'")
        .toPandas()
    )
    means = np.stack(train.features).mean(axis=0)
    features = [
        *bundle.encoding.scales,
        *(code.feature for code in bundle.encoding.listed),
    ]
    labels = (
        pd.read_parquet(f"{small_dir}/category_codes.parquet")
        .set_index("code")
        .code_label
    )

    actual = (
        jobs.adverse_action_reasons(spark, small_dir, model_dir)
        .toPandas()
        .sort_values("reason_rank")
    )
    assert set(actual.request_id) == set(valid_requests.index[valid_requests.p >= 0.45])
    for request_id, reasons in actual.groupby("request_id"):
        request = valid_requests.loc[request_id]
        contributions = (
            pd.Series(bundle.model.coefficients.toArray() * (request.vector - means))
            .groupby(features)
            .sum()
        )
        top_contributions = contributions[contributions > 0].nlargest(3)
        assert list(reasons.feature) == list(top_contributions.index)
        np.testing.assert_allclose(reasons.contribution, top_contributions, atol=1e-9)
        assert list(reasons.code_label) == [
            labels.get(request[name]) for name in top_contributions.index
        ]


def test_decisions_are_traceable_to_model_version(spark, tiny_dir, out):
    traced = to_indexed_pandas(jobs.trace_decisions(spark, tiny_dir, out), "request_id")
    requested_at = (
        pd.read_parquet(f"{tiny_dir}/score_requests.parquet")
        .groupby("request_id")
        .requested_at.min()
    )
    assert list(traced.model_version == "1.0.0") == list(
        requested_at[traced.index] < jobs.RELEASED_AT
    )
    labels = (
        pd.read_parquet(f"{tiny_dir}/credit_cases.parquet")
        .dropna()
        .query("defaulted in (0, 1)")
        .defaulted
    )
    train_sizes = {
        "1.0.0": sum(n - round(n / 5) for n in labels.value_counts()),
        "1.1.0": len(labels),
    }
    for version, train_size in train_sizes.items():
        decisions = traced[traced.model_version == version]
        rescored = to_indexed_pandas(
            jobs.batch_score_requests(
                spark, tiny_dir, model_dir=f"{out}/models/{version}"
            ),
            "request_id",
        )
        assert list(traced.index) == list(rescored.index[rescored.status == "SCORED"])
        assert set(decisions.training_records) == {train_size}
        assert decisions[["estimated_pd", "decision"]].equals(
            rescored.loc[decisions.index, ["estimated_pd", "decision"]]
        )
    assert set(traced.dataset) == {"credit_cases"} and set(
        traced.risk_score_formula
    ) == {"(1 - estimated_pd) * 100"}
    with pytest.raises(ArtifactError, match="version 0.9.0"):
        with_training_metadata(
            create_df(spark, "model_version string", [("1.0.0",), ("0.9.0",)]),
            f"{out}/models",
        )
