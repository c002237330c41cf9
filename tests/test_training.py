"""Test model convergence, holdout performance and report correctness."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models.learners import BoostedTrees, Forest, Logistic
from riskloom.plans.inputs import read_feature_matrix
from riskloom.plans.portfolio import jobs as portfolio
from riskloom.sources.datasets import CREDIT_CASES, LOAN_HISTORY
from tests import brute_force
from tests.support import to_indexed_pandas

# The reports do not depend on the number of trees; the full-size ensembles have their own tests.
SMALL_LEARNERS = {
    "logistic": Logistic(),
    "random_forest": Forest(trees=8, depth=3),
    "boosted_trees": BoostedTrees(trees=4, depth=2, sample=0.8),
}


def read_encoded_rows(spark, folder, dataset):
    return to_indexed_pandas(
        read_feature_matrix(spark, folder, dataset).rows, dataset.row_id
    )


def reference_probabilities(train_pdf, scoring_pdf):
    coefficients, intercept = brute_force.fit_logistic(
        np.stack(train_pdf.features), train_pdf.defaulted.to_numpy()
    )
    return brute_force.sigmoid(
        np.stack(scoring_pdf.features) @ coefficients + intercept
    )


@pytest.fixture(scope="module")
def loans(spark, small_dir):
    encoded_pdf = read_encoded_rows(spark, small_dir, LOAN_HISTORY)
    return encoded_pdf.assign(
        exact=reference_probabilities(
            encoded_pdf[encoded_pdf.split_name == "train"], encoded_pdf
        )
    )


def test_loan_decisions_follow_the_strict_policy(spark, small_dir, loans, out):
    decisions_pdf = to_indexed_pandas(
        portfolio.decide_loan_history(spark, small_dir, out), "record_id"
    )
    assert (decisions_pdf.estimated_pd - loans.exact).abs().mean() <= 0.001
    pd_ranges = decisions_pdf.groupby("decision").estimated_pd.agg(["min", "max"])
    assert pd_ranges["max"]["APPROVE"] <= 0.15 <= pd_ranges["min"]["MANUAL REVIEW"]
    assert pd_ranges["max"]["MANUAL REVIEW"] <= 0.40 <= pd_ranges["min"]["REJECT"]
    assert (
        pd.read_parquet(f"{out}/decision_shares").applicants.sum()
        == (loans.split_name == "test").sum()
    )


def test_default_rate_increases_from_approved_to_rejected(spark, small_dir, out):
    audit_pdf = to_indexed_pandas(
        portfolio.audit_credit_decisions(spark, small_dir, out), "decision"
    )
    decisions_pdf = pd.read_parquet(f"{out}/test_decisions")
    assert audit_pdf.default_rate_pct[
        ["APPROVE", "MANUAL REVIEW", "REJECT"]
    ].is_monotonic_increasing
    assert audit_pdf.applicants["APPROVE"] == (decisions_pdf.estimated_pd <= 0.2).sum()
    encoded_pdf = read_encoded_rows(spark, small_dir, CREDIT_CASES)
    expected_pd = reference_probabilities(
        encoded_pdf[encoded_pdf.split_name == "train"],
        encoded_pdf.loc[decisions_pdf.case_id],
    )
    assert np.abs(decisions_pdf.risk_score - (1 - expected_pd) * 100).mean() <= 0.1
    assert (
        set(audit_pdf.test_rows) == {len(decisions_pdf)} == {audit_pdf.applicants.sum()}
    )
