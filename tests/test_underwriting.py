"""Test the application workflow and the models applied after identity verification."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import OutputValidationError
from riskloom.models.imputation import Imputation
from riskloom.models.underwriting import estimate_default_risk
from riskloom.operators.associations import find_optimal_cutoffs
from riskloom.operators.features import find_leaking_columns
from riskloom.operators.offers import price_offers
from riskloom.plans.statements import render_statement
from riskloom.plans.underwriting import jobs
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_df,
    to_indexed_pandas,
    collect_by_key,
    run_sql,
)


def test_each_application_is_routed_to_one_table_after_rerun(spark, tiny_dir, out):
    jobs.application_workflow(spark, tiny_dir, out)
    ids_by_route = (
        jobs.application_workflow(spark, tiny_dir, out)
        .toPandas()
        .groupby("route")
        .application_id.apply(sorted)
    )
    pii_pdf = pd.read_parquet(f"{tiny_dir}/applications.parquet")[
        ["pan_number", "mobile_number", "account_number"]
    ]
    pii_values = {text.strip() for text in pii_pdf.stack() if len(text) > 9}
    for route, table_name in (
        ("SCORING", "features"),
        ("REVIEW", "review_queue"),
        ("HALTED", "halted_queue"),
    ):
        output_pdf = pd.read_parquet(f"{out}/{table_name}")
        assert sorted(output_pdf.application_id) == ids_by_route[route]
        output_csv = output_pdf.drop(columns="application_id").to_csv()
        assert not [value for value in pii_values if value in output_csv]

    features_df = spark.read.parquet(f"{out}/features")
    assert find_leaking_columns(features_df.columns) == ["application_id"]
    reference_sql = f"SELECT * FROM ({render_statement('feature_vector')}) WHERE application_id IN {ids_by_route['SCORING']}"
    assert_same_rows(features_df.toArrow(), run_sql(reference_sql, tiny_dir))


def test_only_applications_passing_identity_checks_are_scored(spark, small_dir):
    decisions_pdf = (
        jobs.underwrite_applications(spark, small_dir)
        .toPandas()
        .set_index("application_id")
        .sort_index()
    )
    identity_pdf = (
        run_sql(render_statement("identity_checks"), small_dir)
        .to_pandas()
        .set_index("application_id")
        .sort_index()
    )
    assert list(decisions_pdf.identity_status) == list(identity_pdf.identity_status)
    decisions_by_status = (
        decisions_pdf.groupby("identity_status").decision.apply(set).to_dict()
    )
    assert decisions_by_status == {
        "PASS": {"APPROVE", "MANUAL REVIEW", "REJECT"},
        "MANUAL_REVIEW": {"IDENTITY REVIEW"},
        "FAIL": {"HALTED"},
    }
    assert list(decisions_pdf.estimated_pd.between(0, 1)) == list(
        decisions_pdf.identity_status == "PASS"
    )

    labels = (
        run_sql(render_statement("current_forms"), small_dir)
        .to_pandas()
        .set_index("application_id")
        .defaulted
    )
    passed_pdf = decisions_pdf.join(labels).dropna(subset="split_name")
    assert list(passed_pdf.split_name == "new") == list(
        ~passed_pdf.defaulted.isin([0, 1])
    )
    for _, class_pdf in passed_pdf[passed_pdf.split_name != "new"].groupby("defaulted"):
        assert (class_pdf.split_name == "test").sum() == round(len(class_pdf) / 5)
    test_pdf = passed_pdf[passed_pdf.split_name == "test"]
    assert brute_force.roc_auc(test_pdf.defaulted, test_pdf.estimated_pd) >= 0.62


def test_underwriting_meets_minimum_auc_on_large_dataset(spark, large_dir):
    test_pdf = (
        jobs.underwrite_applications(spark, large_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    labels = (
        run_sql(render_statement("current_forms"), large_dir)
        .to_pandas()
        .set_index("application_id")
        .defaulted
    )
    assert len(test_pdf) >= 1000
    assert (
        brute_force.roc_auc(labels[test_pdf.application_id], test_pdf.estimated_pd)
        >= 0.68
    )


def test_thin_file_applications_are_scored_without_bureau_data(spark, small_dir, out):
    thin_file_pdf = jobs.thin_file_scoring(spark, small_dir, out).toPandas()
    expected = run_sql(
        f"""SELECT application_id
            FROM ({render_statement("identity_checks")}) JOIN ({render_statement("bureau_attach")}) USING (application_id)
            WHERE identity_status = 'PASS'
              AND (score_band IN ('No Report', 'No Score') OR coalesce(credit_history_length_months, 0) < 12)""",
        small_dir,
    )
    assert sorted(thin_file_pdf.application_id) == sorted(
        expected["application_id"].to_pylist()
    )
    assert thin_file_pdf.estimated_pd.between(0, 1).all()
    assert list(thin_file_pdf.decision == "APPROVE") == list(
        (thin_file_pdf.estimated_pd < 0.2) & thin_file_pdf.has_bank_statement
    )
    test_pdf = thin_file_pdf[thin_file_pdf.split_name == "test"]
    (reported_auc,) = pd.read_parquet(f"{out}/hold_out_quality").roc_auc
    assert reported_auc == pytest.approx(
        brute_force.roc_auc(test_pdf.defaulted, test_pdf.estimated_pd)
    )


def test_scores_missing_values_and_outliers_without_test_set_leakage(spark):
    schema = (
        "application_id long, defaulted int, debt double, unknown double, work string"
    )
    labeled_rows = [
        (i, int(i % 10 > 5 or i % 17 == 0), i % 10, None, "clerk") for i in range(200)
    ]
    edge_case_rows = [
        (900, None, NAN, None, None),
        (901, 9, INF, 1.0, "pilot"),
        (902, None, 1e300, None, " CLERK"),
    ]
    df = create_df(spark, schema, labeled_rows + edge_case_rows)
    feature_cols = ["debt", "unknown", "work"]
    scored = collect_by_key(estimate_default_risk(df, feature_cols), "application_id")
    assert all(0 < row["estimated_pd"] < 1 for row in scored.values())
    assert (
        scored[902]["estimated_pd"]
        == scored[9]["estimated_pd"]
        > 0.5
        > scored[1]["estimated_pd"]
    )

    test_ids = [
        application_id
        for application_id, row in scored.items()
        if row["split_name"] == "test"
    ]
    perturbed_df = df.withColumn(
        "debt",
        F.when(F.col("application_id").isin(test_ids), -50.0).otherwise(F.col("debt")),
    )
    rescored = collect_by_key(
        estimate_default_risk(perturbed_df, feature_cols), "application_id"
    )
    assert rescored[900]["estimated_pd"] == pytest.approx(
        scored[900]["estimated_pd"], abs=1e-9
    )
    with pytest.raises(OutputValidationError):
        estimate_default_risk(df, ["debt", "application_id"])


def test_thin_file_scoring_meets_minimum_auc_on_large_dataset(spark, large_dir):
    test_pdf = (
        jobs.thin_file_scoring(spark, large_dir).where("split_name = 'test'").toPandas()
    )
    assert (
        len(test_pdf) >= 200
        and brute_force.roc_auc(test_pdf.defaulted, test_pdf.estimated_pd) >= 0.66
    )


def test_rare_employment_category_affects_default_probability(spark):
    common_rows = [(i, int(i // 49 % 5 == 0), f"trade {i % 49}") for i in range(4_900)]
    rare_rows = [(5_000 + i, 1, "stunt pilot") for i in range(60)]
    df = create_df(
        spark,
        "application_id long, defaulted int, work string",
        common_rows + rare_rows,
    )
    probabilities = to_indexed_pandas(
        estimate_default_risk(df, ["work"]), "application_id"
    ).estimated_pd
    assert probabilities[5_000] > probabilities[:4_900].max() + 0.03


def test_imputation_and_feature_pruning_use_training_statistics(
    spark, awkward_dir, out
):
    actual_pdf = to_indexed_pandas(
        jobs.impute_and_prune_features(spark, awkward_dir, out), "application_id"
    )
    raw_pdf = (
        run_sql(render_statement("feature_vector"), awkward_dir)
        .to_pandas()
        .set_index("application_id")
        .loc[actual_pdf.index]
    )
    employment_type = raw_pdf.pop("employment_type")
    is_train = actual_pdf.split_name == "train"
    raw_pdf = raw_pdf.astype(float).replace([INF, -INF], NAN)
    raw_pdf["credit_score"] = raw_pdf.credit_score.where(
        raw_pdf.credit_score.between(300, 900)
    )
    imputed_pdf = raw_pdf.fillna(raw_pdf[is_train].median()).fillna(0)
    selected_cols, is_correlated = [], imputed_pdf[is_train].corr().abs() > 0.8
    for name in imputed_pdf:
        selected_cols += [] if is_correlated[name][selected_cols].any() else [name]
    scaled_pdf = (
        imputed_pdf[selected_cols] - imputed_pdf[selected_cols][is_train].mean()
    ) / imputed_pdf[selected_cols][is_train].std(ddof=0).replace(0, 1)
    indicators = [
        employment_type == code
        for code in sorted(set(employment_type[is_train].dropna()))
    ]
    np.testing.assert_allclose(
        np.stack(actual_pdf.features),
        np.column_stack([scaled_pdf, *indicators]),
        atol=1e-9,
    )
    assert list(actual_pdf.imputed_count) == list(raw_pdf.isna().sum(axis=1))
    dropped_cols = [name for name in imputed_pdf if name not in selected_cols]
    assert set(map(tuple, actual_pdf.dropped_features)) == {tuple(dropped_cols)}
    assert Imputation.load(spark, out).dropped == dropped_cols


def test_correlation_pruning_compares_only_against_retained_features(spark):
    signal, noise = np.random.default_rng(0).normal(size=(2, 400))
    features = np.column_stack(
        [signal, signal + 0.55 * noise, signal + 1.7 * noise, np.full(400, NAN)]
    )
    imputation = Imputation.fit(
        create_df(
            spark,
            "a double, b double, c double, d double",
            map(tuple, features.tolist()),
        )
    )
    assert (
        imputation.dropped,
        imputation.fills["d"],
        list(imputation.encoding.scales),
    ) == (["b"], 0, ["a", "c", "d"])


def test_offers_match_hand_computed_values(spark):
    schema = (
        "application_id long, estimated_pd double, decision string, foir_status string, "
        "monthly_income_declared double, monthly_expenses double, total_existing_emi double, "
        "loan_tenure_months int, loan_amount_requested double"
    )
    rows = [
        (1, 0.1, "APPROVE", "WITHIN", 1_000.0, 200.0, 100.0, 1, 100.0),
        (2, 0.4, "MANUAL REVIEW", "EXCEEDED", 1_000.0, 200.0, 97.0, 1, 900.0),
        (3, 0.1, "APPROVE", "EXCEEDED", 1_000.1, 599.76, 0.3, 12, 900.0),
        (4, 0.5, "REJECT", "WITHIN", 1_000.0, 0.0, 0.0, 12, 900.0),
        (5, 0.5, "REJECT", "INVALID", NAN, 0.0, None, 0, 900.0),
        (6, 0.1, "APPROVE", "INVALID", 1_000.0, INF, 0.0, 12, 900.0),
    ]
    offers = [
        tuple(row)[3:]
        for row in price_offers(create_df(spark, schema, rows))
        .orderBy("application_id")
        .collect()
    ]
    assert offers[0] == pytest.approx(("FULL", 15, 300 / 1.0125, 100, 101.25))
    assert offers[1] == pytest.approx(("REDUCED", 18, 200, 200, 203))
    assert offers[2] == ("NO_ROOM", 15, 0, 0, 0)
    assert offers[3:] == [
        (status, None, None, None, None)
        for status in ("DECLINED", "INVALID", "INVALID")
    ]


def test_offers_are_consistent_with_underwriting_decisions(spark, awkward_dir):
    offers_pdf = to_indexed_pandas(
        jobs.price_loan_offers(spark, awkward_dir), "application_id"
    )
    passed_df = jobs.underwrite_applications(spark, awkward_dir).where(
        "identity_status = 'PASS'"
    )
    decisions_pdf = to_indexed_pandas(passed_df, "application_id")
    assert offers_pdf.decision.equals(decisions_pdf.decision)
    np.testing.assert_allclose(
        offers_pdf.estimated_pd, decisions_pdf.estimated_pd, atol=1e-9
    )
    foir_status = (
        run_sql(render_statement("foir_check"), awkward_dir)
        .to_pandas()
        .set_index("application_id")
        .foir_status
    )
    assert list(offers_pdf.offer_status == "INVALID") == list(
        foir_status[offers_pdf.index] == "INVALID"
    )


def test_optimal_cutoffs_match_hand_computed_values(spark):
    outcomes = [
        (1.0, 0),
        (2.0, 0),
        (3.0, 1),
        (4.0, 0),
        (4.0, 0),
        (5.0, 1),
        (None, 1),
        (0.0, 9),
    ]
    df = create_df(spark, "ratio double, defaulted int", outcomes).withColumns(
        {
            "safe_only": F.when(F.col("defaulted") == 0, 1.0),
            "absent": F.lit(None).cast("double"),
        }
    )
    report_df = find_optimal_cutoffs(df, {"ratio": 3.5, "safe_only": 1, "absent": 1})
    assert {row.measure: tuple(row)[1:] for row in report_df.collect()} == {
        "ratio": (6, 2, 2, 0.5, 0, 0.5, 0),
        "safe_only": (4, 0, *[None] * 5),
        "absent": (0, 0, *[None] * 5),
    }
