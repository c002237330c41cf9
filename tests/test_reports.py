"""Tests for reports against hand-computed values, including scores exactly on the thresholds."""

import math
from datetime import date

import pandas as pd
import pytest

from riskloom.operators import drift, metrics
from riskloom.plans.exploration.jobs import profile_credit_cases
from riskloom.plans.statements import render_statement
from riskloom.sources.datasets import CREDIT_CASES
from tests.support import assert_same_rows, create_df, run_sql

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)
LOANS = [
    (0.10, 0, "f", JANUARY),
    (0.15, 1, "f", JANUARY),
    (0.20, 0, "m", JANUARY),
    (0.30, 0, "m", MARCH),
    (0.40, 1, None, MARCH),
    (0.45, 0, "m", MARCH),
    (0.50, 0, "f", MARCH),
    (0.70, 1, "m", MARCH),
]


@pytest.fixture(scope="module")
def scores(spark):
    schema = "model_name string, estimated_pd double, defaulted int, sex string, month_start date"
    return create_df(spark, schema, [("only", *loan) for loan in LOANS])


def lines(report_df, num_key_cols=1):
    rows = [tuple(row) for row in report_df.drop("model_name").collect()]
    return {
        row[0] if num_key_cols == 1 else row[:num_key_cols]: pytest.approx(
            row[num_key_cols:]
        )
        for row in rows
    }


def test_threshold_sweep(scores):
    assert lines(metrics.threshold_sweep(scores)) == {
        20: (6, 2 / 6, 2 / 3, 4 / 9, 25, 75),
        30: (5, 2 / 5, 2 / 3, 4 / 8, 37.5, 62.5),
        40: (4, 2 / 4, 2 / 3, 4 / 7, 50, 50),
        50: (2, 1 / 2, 1 / 3, 2 / 5, 75, 25),
        60: (1, 1, 1 / 3, 2 / 4, 87.5, 12.5),
        70: (1, 1, 1 / 3, 2 / 4, 87.5, 12.5),
    }


def test_classification_report(scores):
    assert lines(metrics.classification_report(scores)) == {
        "non_default": (4 / 6, 4 / 5, 8 / 11, 5),
        "default": (1 / 2, 1 / 3, 2 / 5, 3),
        "accuracy": (None, None, 5 / 8, 8),
        "macro_avg": (7 / 12, 17 / 30, 31 / 55, 8),
        "weighted_avg": (29 / 48, 5 / 8, 133 / 220, 8),
    }


def test_score_drift(scores):
    baseline = [n / 5.5 for n in (3.5, 0.5, 0.5, 0.5, 0.5)]
    current = [n / 7.5 for n in (0.5, 2.5, 2.5, 1.5, 0.5)]
    psi = sum(
        (curr - base) * math.log(curr / base) for curr, base in zip(current, baseline)
    )
    assert lines(drift.compute_population_stability(scores)) == {
        JANUARY: (3, 0.15, 0),
        MARCH: (5, 0.47, psi),
    }


def test_credit_profile_writes_side_outputs(spark, awkward_dir, out):
    profile_credit_cases(spark, awkward_dir, out)
    cases = pd.read_parquet(f"{awkward_dir}/credit_cases.parquet")

    def read_output(name):
        return pd.read_parquet(f"{out}/{name}")

    shape = set(read_output("shape").select_dtypes("number").stack())
    assert {len(cases), cases.drop(columns="case_id").duplicated().sum()} <= shape
    assert sorted(read_output("schema_review").column_name) == sorted(cases.columns)
    class_counts = read_output("class_balance").loc[0, ["non_defaults", "defaults"]]
    assert tuple(class_counts) == tuple(cases.defaulted.value_counts()[[0, 1]])
    by_code = (
        read_output("default_rates_by_code")
        .query("feature == 'housing'")
        .set_index("code")
    )
    assert by_code.row_count.to_dict() == cases.housing.value_counts().to_dict()
    assert (
        by_code.defaults.to_dict()
        == (cases.defaulted == 1).groupby(cases.housing).sum().to_dict()
    )
    histograms = read_output("histograms").groupby("feature").value_count
    assert set(histograms.size()) == {20}
    assert histograms.sum().to_dict() == cases[CREDIT_CASES.numerical].count().to_dict()
    correlations = (
        read_output("correlations").set_index(["column_a", "column_b"]).correlation
    )
    assert correlations["age_years", "credit_amount"] == pytest.approx(
        cases.age_years.corr(cases.credit_amount)
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/gates").toArrow(),
        run_sql(render_statement("dataset_gates"), awkward_dir),
    )
