"""Tests that duplicate rows are counted exactly, once per report. Edge-case and malformed strings are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from riskloom.operators.quality import run_table_checks
from riskloom.plans.exploration.jobs import profile_credit_cases
from riskloom.sources.datasets import CREDIT_CASES
from tests.support import NAN, create_df, collect_by_key, count_shuffled_rows, table


def repeats(df):
    return collect_by_key(run_table_checks(df, CREDIT_CASES, {}), "gate")[
        "no_duplicates"
    ]["observed"]


def test_credit_profile_shuffles_cases_once(spark, tmp_path, out):
    # Rows are distinct, but the features have low cardinality, so the report's other tables are small.
    cases = [
        {"case_id": n, "age_years": n % 100, "credit_amount": n // 100}
        for n in range(10_000)
    ]
    table(spark, "credit_cases", cases).coalesce(1).write.parquet(
        f"{tmp_path}/credit_cases.parquet"
    )
    with count_shuffled_rows(spark) as shuffle_counts:
        profile_credit_cases(spark, str(tmp_path), out).collect()
    assert 0 < shuffle_counts.total() < 1.5 * len(cases)


def test_delimiters_and_nulls_do_not_cause_false_duplicates(spark):
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        ",",
        "a,",
        ",a",
        "\\",
        "\\,",
        ",\\",
        "\\\\",
        "\\N",
        "N",
        "null",
        "1",
        "1,",
    ]
    rows = list(itertools.product(texts, texts, [None, 1, -1], texts))
    assert (
        repeats(
            create_df(
                spark,
                "a string, b string, n long, c string",
                rows + rows[:100] + rows[:1],
            )
        )
        == 101
    )


def test_strings_are_compared_bytewise(spark):
    invalid_utf8_df = create_df(
        spark, "raw binary", [(b"\xff,",), (b"\xfe,",), (b"\xfe,",)]
    )
    assert repeats(invalid_utf8_df.select(F.col("raw").cast("string"))) == 1


def test_doubles_and_arrays_are_compared_by_value(spark):
    rows = [
        (0.0, ["a, b"]),
        (-0.0, ["a, b"]),
        (0.0, ["a", "b"]),
        (NAN, None),
        (NAN, None),
        (None, None),
    ]
    assert repeats(create_df(spark, "ratio double, tags array<string>", rows)) == 2


def test_empty_table_has_no_duplicates(spark):
    assert repeats(table(spark, "credit_cases", [])) == 0


@pytest.mark.parametrize(("undeclared", "expected"), [([], 3), (["branch"], 2)])
def test_profile_duplicate_check_includes_undeclared_columns(
    spark, tmp_path, out, undeclared, expected
):
    cases_df = table(
        spark,
        "credit_cases",
        [{"case_id": case_id, "age_years": 30} for case_id in (1, 1, 2, None)],
    )
    input_df = cases_df.withColumns(
        {name: F.col("case_id").isNull() for name in undeclared}
    )
    input_df.write.parquet(f"{tmp_path}/credit_cases.parquet")
    profile_credit_cases(spark, str(tmp_path), out)
    shape = dict(spark.read.parquet(f"{out}/shape").collect())
    checks = collect_by_key(spark.read.parquet(f"{out}/gates"), "gate")
    assert (shape["records"], shape["missing_values"], shape["duplicate_rows"]) == (
        4,
        80,
        3,
    )
    assert (checks["no_missing"]["observed"], checks["no_duplicates"]["observed"]) == (
        80,
        expected,
    )
