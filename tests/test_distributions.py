"""Tests that approximate statistics stay within their error bounds and undefined statistics are null."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.operators import associations, distributions, quality
from riskloom.plans.exploration import jobs as exploration
from riskloom.plans.quality import jobs as quality_jobs
from riskloom.plans.statements import render_statement
from riskloom.sources.datasets import CREDIT_CASES, LOAN_HISTORY
from riskloom.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_df,
    collect_by_key,
    records,
    run_sql,
)


def test_statistics_for_sparse_and_constant_columns(spark, as_on_a_cluster):
    df = create_df(
        spark,
        "one double, two double, flat double",
        [(5, 1, 0.1), (NAN, 3, 0.1), (None, INF, 0.1)],
    )
    unpivoted_df = distributions.unpivot_numeric_features(df, df.columns)
    stats = collect_by_key(distributions.describe(unpivoted_df), "feature")
    assert [
        (stats[name]["std_value"], stats[name]["skew_value"]) for name in df.columns
    ] == [
        (None, None),
        (pytest.approx(2**0.5), None),
        (0, None),
    ]
    assert (
        stats["two"]["q25"],
        stats["two"]["whisker_high"],
        stats["flat"]["outlier_count"],
    ) == (1.5, 3, 0)
    bins = collect_by_key(
        distributions.histograms(unpivoted_df, 5), "feature", "bin_no"
    )
    assert [bins["one", bin_no]["value_count"] for bin_no in range(5)] == [
        0,
        0,
        1,
        0,
        0,
    ]
    assert [bins["two", bin_no]["value_count"] for bin_no in range(5)] == [
        1,
        0,
        0,
        0,
        1,
    ]


def test_correlation_requires_variance_in_pairwise_complete_rows(spark):
    rows = [(0.1, 1, None), (0.1, 2, None), (0.1, 4, None), (7, NAN, None)]
    df = create_df(spark, "a double, b double, c double", rows)
    matrix = collect_by_key(
        associations.correlation_matrix(df.repartition(3), df.columns),
        "column_a",
        "column_b",
    )
    assert len(matrix) == 9
    assert (matrix["b", "a"]["pair_count"], matrix["b", "a"]["correlation"]) == (
        3,
        None,
    )
    assert (matrix["a", "a"]["correlation"], matrix["a", "a"]["is_high"]) == (1, False)
    assert (matrix["c", "c"]["pair_count"], matrix["c", "c"]["correlation"]) == (
        0,
        None,
    )


@pytest.mark.parametrize("outlier", [0.9, 40.0, 1e6])
def test_density_is_within_one_percent_of_exact_kde(spark, outlier):
    values = np.append(np.random.default_rng(0).beta(2, 6, 3000), outlier)
    edge_case_rows = [(0, NAN), (0, None), (1, 0.3), (1, 0.3), (9, 0.1), (9, 0.2)]
    df = create_df(
        spark,
        "defaulted int, ratio double",
        [(0, value) for value in values] + edge_case_rows,
    )
    curve = (
        distributions.density_by_outcome(df, "ratio").toPandas().sort_values("point_no")
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    exact_kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert set(curve.defaulted) == {0}
    np.testing.assert_allclose(curve.grid_value, grid, rtol=1e-9, atol=1e-9)
    assert np.abs(curve.density - exact_kde).max() <= 0.01 * exact_kde.max()


def test_approx_stats_stay_within_error_bounds(spark):
    df = spark.range(300_000, numPartitions=12).select(
        F.exp(F.randn(1)).alias("wide"), F.floor(F.rand(2) * 7).alias("few")
    )
    approx_stats = collect_by_key(
        distributions.compute_approx_stats(df, df.columns), "feature"
    )
    for name, values in df.toArrow().to_pandas().items():
        row = approx_stats[name]
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(row["approx_distinct"] - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for column, q in (
            ("approx_q25", 0.25),
            ("approx_median", 0.5),
            ("approx_q75", 0.75),
        ):
            assert (values < row[column]).mean() <= q + 0.001 and (
                values <= row[column]
            ).mean() >= q - 0.001


def test_approximate_jobs_cover_every_feature_and_class(spark, awkward_dir):
    loans = pd.read_parquet(f"{awkward_dir}/loan_history.parquet")
    profile = collect_by_key(
        exploration.approx_numeric_profile(spark, awkward_dir), "feature"
    )
    assert {name: row["value_count"] for name, row in profile.items()} == {
        name: np.isfinite(loans[name]).sum() for name in LOAN_HISTORY.numerical
    }
    assert (
        len(
            collect_by_key(
                exploration.density_curve(spark, awkward_dir), "defaulted", "point_no"
            )
        )
        == 400
    )


def test_numeric_summary_includes_all_null_feature(spark, tiny_dir, out):
    loans_df = read_table(spark, tiny_dir, "loan_history").withColumn(
        "age", F.lit(None).cast("long")
    )
    loans_df.write.parquet(f"{out}/loan_history.parquet")
    assert set(
        collect_by_key(exploration.numeric_summary(spark, out), "feature")[
            "age"
        ].values()
    ) == {"age", 0, None}


def test_quality_checks_report_missing_and_undeclared_columns(
    spark, tiny_dir, out, caplog
):
    cases_df = (
        read_table(spark, tiny_dir, "credit_cases")
        .drop("credit_amount", "job")
        .withColumn("hobby", F.lit("chess"))
    )
    cases_df.write.parquet(f"{out}/credit_cases.parquet")
    checks = collect_by_key(quality_jobs.dataset_gates(spark, out), "gate")
    assert (checks["column_count"]["observed"], checks["column_count"]["passed"]) == (
        20,
        False,
    )
    assert checks["positive_amount"]["observed"] == checks["has_rows"]["observed"]
    assert all(name in caplog.text for name in ("credit_amount", "job", "hobby"))
    findings = {
        row["column_name"]: row["finding"]
        for row in records(quality.schema_review(cases_df, CREDIT_CASES))
    }
    assert (findings["job"], findings["hobby"], findings["housing"]) == (
        "missing",
        "undeclared",
        "ok",
    )


def test_dataset_shape_lists_every_column(spark, tiny_dir):
    shape = collect_by_key(
        quality_jobs.dataset_shape(spark, tiny_dir), "dataset", "column_name"
    )
    cases = pd.read_parquet(f"{tiny_dir}/credit_cases.parquet")
    assert len(shape) == 17 + 22
    job_profile = shape["credit_cases", "job"]
    assert (job_profile["column_role"], job_profile["row_count"]) == (
        "categorical",
        len(cases),
    )
    assert job_profile["example"] == cases.job.dropna().min()


def test_loan_report_matches_individual_jobs(spark, awkward_dir, out):
    exploration.profile_loan_history(spark, awkward_dir, out)
    jobs_by_output = {
        "validity_rules": "validity_rule_counts",
        "histograms": "feature_histograms",
        "class_comparison": "target_group_summary",
        "default_rates_by_band": "bin_default_rates",
        "correlations": "correlation_matrix",
    }
    for output_name, job in jobs_by_output.items():
        assert_same_rows(
            pq.read_table(f"{out}/{output_name}"),
            run_sql(render_statement(job), awkward_dir),
        )
    loans = pd.read_parquet(f"{awkward_dir}/loan_history.parquet")
    assert list(pd.read_parquet(f"{out}/repeats").repeated_ids) == [
        len(loans) - loans.applicant_id.nunique()
    ]
