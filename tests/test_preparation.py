"""Tests for train/test splits, cross-validation folds and feature encoding."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import OutputValidationError, InputError
from riskloom.functions.vectors import sparse_vector
from riskloom.models.encoding import VECTOR_COL, Encoding
from riskloom.models.split import StratifiedSplit
from riskloom.operators.associations import compute_multicollinearity
from riskloom.plans.inputs import read_feature_matrix
from riskloom.plans.preparation import jobs
from riskloom.sources.datasets import CREDIT_CASES, LOAN_HISTORY
from tests.support import NAN, create_df, collect_by_key, get_feature_names, records


def create_labelled_df(spark, num_repaid, num_defaulted):
    return spark.range(num_repaid + num_defaulted).withColumn(
        "defaulted", (F.col("id") >= num_repaid).cast("int")
    )


def get_fold_assignments(df, **options):
    assigned_df = StratifiedSplit.fit(df, "id", **options).assign(df)
    return {row["id"]: row["fold_no"] for row in records(assigned_df)}


@pytest.mark.parametrize("sizes", [(1, 2), (3, 0), (7, 8), (700, 300), (400_003, 12)])
def test_split_and_fold_sizes_are_exact_per_class(spark, sizes):
    df = create_labelled_df(spark, *sizes)
    counts = (
        StratifiedSplit.fit(df, "id")
        .assign(df)
        .groupBy("defaulted", "fold_no")
        .count()
        .collect()
    )
    actual = {(label, fold): count for label, fold, count in counts}
    for label, size in enumerate(sizes):
        fold_sizes = [actual.get((label, fold), 0) for fold in range(5)]
        assert actual.get((label, None), 0) == round(size / 5) == size - sum(fold_sizes)
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_fold_assignment_depends_on_seed_not_partitioning(spark):
    df = create_labelled_df(spark, 700, 300)
    baseline = get_fold_assignments(df)
    assert get_fold_assignments(df.orderBy(F.desc("id")).repartition(7)) == baseline
    assert get_fold_assignments(df, seed=43) != baseline
    assert (
        250
        < np.mean(
            [
                row_id
                for row_id, fold in baseline.items()
                if fold is None and row_id < 700
            ]
        )
        < 450
    )


@pytest.mark.parametrize("max_listed", [0, 100])
def test_encoding_handles_constant_columns_and_unseen_categories(
    spark, out, max_listed
):
    emoji = "\N{GRINNING FACE}"
    tilde = "\N{FULLWIDTH TILDE}"
    schema = "kind string, size long, flat double"
    train_df = create_df(
        spark, schema, [("b", 1, 0.1), (emoji, 3, 0.1), (tilde, 1, 0.1), ("", 3, 0.1)]
    )
    fitted = Encoding.fit(train_df, max_listed)
    fitted.save(out)
    encoding = Encoding.load(spark, out)
    assert encoding == fitted and encoding.fingerprint() == fitted.fingerprint()
    assert get_feature_names(encoding) == [
        "size",
        "flat",
        "kind_",
        "kind_b",
        f"kind_{tilde}",
        f"kind_{emoji}",
    ]
    test_df = create_df(spark, schema, [("b", 4, 1.1), ("B", 2, 0.1)])
    joined_df = encoding.with_positions(test_df, "size", max_broadcast=0)
    assert {row.kind: row.code_positions for row in joined_df.collect()} == {
        "b": [3],
        "B": [None],
    }
    vectors = (
        encoding.encode(test_df, "size")
        .orderBy(F.desc("size"))
        .select("features")
        .collect()
    )
    np.testing.assert_allclose(
        [row[0] for row in vectors], [[2, 1, 0, 1, 0, 0], [0] * 6], atol=1e-12
    )


@pytest.mark.parametrize(
    "column",
    [
        "case_id",
        "defaulted",
        "pan_verified",
        "name_match_score",
        "identity_match_status",
    ],
)
def test_encoding_rejects_id_label_and_identity_columns(spark, column):
    with pytest.raises(OutputValidationError, match=column):
        Encoding.fit(spark.range(3).toDF(column))


def test_encoding_rejects_empty_input(spark):
    with pytest.raises(InputError):
        Encoding.fit(spark.range(0).toDF("size"))


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (jobs.preprocess_loan_history, LOAN_HISTORY),
        (jobs.preprocess_credit_cases, CREDIT_CASES),
    ],
)
def test_feature_matrices_use_train_statistics_only(
    spark, awkward_dir, out, job, dataset
):
    source = (
        pd.read_parquet(f"{awkward_dir}/{dataset.name}.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )
    usable = (
        source[source.defaulted.isin([0, 1])].set_index(dataset.row_id).sort_index()
    )
    matrix = (
        job(spark, awkward_dir, out).toPandas().set_index(dataset.row_id).sort_index()
    )
    assert list(matrix.index) == list(usable.index)

    train = usable[matrix.split_name == "train"]
    expected = {
        name: (usable[name] - train[name].mean()) / train[name].std(ddof=0)
        for name in dataset.numerical
    }
    for name in dataset.categorical:
        expected |= {
            f"{name}_{code}": usable[name] == code for code in sorted(set(train[name]))
        }
    np.testing.assert_allclose(
        np.stack(matrix.features), pd.DataFrame(expected).to_numpy(float), atol=1e-9
    )

    assert list(
        pd.read_parquet(f"{out}/feature_names").sort_values("position").feature
    ) == list(expected)
    assert get_feature_names(Encoding.load(spark, out)) == list(expected)
    written_counts = [
        len(pd.read_parquet(f"{out}/matrix/split_name={split}"))
        for split in ("train", "test")
    ]
    assert written_counts == [len(train), len(usable) - len(train)]


def test_all_credit_jobs_use_same_split(spark, awkward_dir):
    split = collect_by_key(jobs.stratified_split(spark, awkward_dir), "case_id")
    folds = collect_by_key(jobs.stratified_folds(spark, awkward_dir), "case_id")
    encoded = collect_by_key(
        jobs.preprocess_credit_cases(spark, awkward_dir), "case_id"
    )
    assert len(split) == len(pd.read_parquet(f"{awkward_dir}/credit_cases.parquet"))
    for case_id, row in split.items():
        assert (
            row["is_usable"] == (case_id in folds) == (row["split_name"] != "excluded")
        )
        if row["is_usable"]:
            assert (
                row["split_name"]
                == folds[case_id]["split_name"]
                == encoded[case_id]["split_name"]
            )

    summary = collect_by_key(jobs.split_summary(spark, awkward_dir), "split_name")
    assert summary["test"]["row_count"] == sum(
        row["fold_no"] is None for row in folds.values()
    )
    assert summary["all"]["defaults"] == sum(row["defaulted"] for row in folds.values())
    assert all(row.passed for row in jobs.matrix_gates(spark, awkward_dir).collect())
    for row in jobs.scaling_check(spark, awkward_dir).collect():
        assert ((row.scaled_mean, row.scaled_std) == pytest.approx((0, 1))) == (
            row.split_name == "train"
        )


def test_each_matrix_defect_fails_only_its_quality_check(spark, tiny_dir):
    matrix = read_feature_matrix(spark, tiny_dir, CREDIT_CASES).laid_out()
    df = matrix.rows
    is_test = F.col("split_name") == "test"
    leaky_encoding = replace(
        matrix.encoding, code_counts={**matrix.encoding.code_counts, "pan_verified": 0}
    )

    def with_vector(width, value):
        return df.withColumn(
            VECTOR_COL, sparse_vector(width, F.lit([0]), F.lit([value]))
        )

    invalid_matrices = {
        "train_rows_kept": replace(
            matrix, rows=df.where(is_test | (F.col("fold_no") > 0))
        ),
        "test_rows_kept": replace(matrix, rows=df.union(df.where(is_test).limit(1))),
        "equal_width": replace(matrix, rows=with_vector(7, 1.0)),
        "all_finite": replace(matrix, rows=with_vector(matrix.encoding.width, NAN)),
        "target_binary": replace(
            matrix, rows=df.withColumn("defaulted", F.col("defaulted") * 2)
        ),
        "no_leakage": replace(matrix, encoding=leaky_encoding),
    }
    for check_name, invalid_matrix in invalid_matrices.items():
        assert [
            row.gate for row in invalid_matrix.gates().collect() if not row.passed
        ] == [check_name]


def test_multicollinearity_is_computed_on_train_split(spark, awkward_dir):
    train_ids = (
        jobs.preprocess_loan_history(spark, awkward_dir)
        .where("split_name = 'train'")
        .toPandas()
        .record_id
    )
    loans = pd.read_parquet(f"{awkward_dir}/loan_history.parquet").set_index(
        "record_id"
    )
    train = loans.loc[train_ids, list(jobs.RELATED_FEATURES)].astype(float)
    actual = collect_by_key(jobs.train_redundancy_review(spark, awkward_dir), "feature")
    assert list(actual) == list(train.columns)
    for name, row in actual.items():
        predictors = train.drop(columns=name).assign(intercept=1.0)
        residuals = (
            train[name] - predictors @ np.linalg.lstsq(predictors, train[name])[0]
        )
        assert (row["train_rows"], row["correlations"]) == (
            len(train),
            pytest.approx(list(train.corr()[name])),
        )
        assert row["variance_inflation"] == pytest.approx(
            train[name].var() / residuals.var()
        )


@pytest.mark.parametrize(
    ("third", "correlation"),
    [(lambda n: n % 2, pytest.approx(0.2**0.5)), (lambda n: 7, None)],
)
def test_vif_is_null_for_singular_or_undefined_correlation_matrix(
    spark, third, correlation
):
    df = create_df(
        spark, "a long, b long, c long", [(n, -2 * n, third(n)) for n in range(4)]
    )
    actual = collect_by_key(compute_multicollinearity(df, ["a", "b", "c"]), "feature")
    assert actual["a"]["correlations"] == [1, pytest.approx(-1), correlation]
    assert [row["redundant_with"] for row in actual.values()] == [["b"], ["a"], []]
    assert {row["variance_inflation"] for row in actual.values()} == {None}
