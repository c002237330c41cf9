"""Tests for table reads, CSV ingestion and versioned table merges. The malformed lines are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.sources.csv import DIALECT, WRONG_FIELD_COUNT, ingest_csv, read_csv
from riskloom.sources.merging import VersionedTable
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import read_table
from tests.support import INF, NAN, assert_same_rows, create_df, collect_by_key, table

HEADER = ",".join(TABLE_SCHEMAS["loan_history"])


def test_read_table_reports_missing_tables_and_columns(spark, tiny_dir, out):
    with pytest.raises(InputError, match="missing input: no pan_registry"):
        read_table(spark, out, "pan_registry")
    read_table(spark, tiny_dir, "pan_registry").drop("registered_dob").write.parquet(
        f"{out}/pan_registry.parquet"
    )
    with pytest.raises(InputError, match="missing columns .*registered_dob"):
        read_table(spark, out, "pan_registry")


def test_read_table_conforms_to_declared_schema(spark, tiny_dir, out):
    cases_df = read_table(spark, tiny_dir, "credit_cases")
    reordered_df = cases_df.select(F.lit(1).alias("extra"), *reversed(cases_df.columns))
    reordered_df.withColumn("age_years", F.col("age_years").cast("int")).write.parquet(
        f"{out}/credit_cases.parquet"
    )
    assert_same_rows(
        read_table(spark, out, "credit_cases").toArrow(), cases_df.toArrow()
    )


def test_csv_round_trip_preserves_edge_case_values(spark, out):
    texts = [
        "a,b",
        '"',
        '""',
        " x ",
        " ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "back\\",
        '\\"',
    ]
    texts += ["#1", "é", "null", HEADER, None]
    ratios = [NAN, INF, -INF, 1e-300, 0.1 + 0.2, None]
    rows = [
        {
            "record_id": n,
            "applicant_id": -(2**63),
            "employment_type": text,
            "debt_to_income_ratio": ratios[n % 6],
        }
        for n, text in enumerate(texts)
    ]
    loans_df = table(spark, "loan_history", rows)
    loans_df.repartition(3).write.options(**DIALECT).csv(f"{out}/raw")
    loaded_df = ingest_csv(spark, f"{out}/raw", "loan_history", out)
    assert_same_rows(
        loaded_df.toArrow(),
        loans_df.withColumn("load_status", F.lit("LOADED")).toArrow(),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_are_quarantined(spark, tmp_path, out, line_end):
    lines = [
        HEADER,
        '1,1,30,""' + ",5" * 13,
        "2,2,3.5,Clerk,n/a" + ",5" * 12,
        "3,3,30",
        "4,4,30,Clerk" + ",5" * 14,
    ]
    csv_path = tmp_path / "loans.csv"
    csv_path.write_bytes(content := line_end.join(lines).encode())
    actual = collect_by_key(
        ingest_csv(spark, str(csv_path), "loan_history", out), "record_id"
    )
    assert [actual[n]["load_status"] for n in (1, 2, 3, 4)] == [
        "LOADED",
        *["QUARANTINED"] * 3,
    ]
    assert (
        actual[1]["employment_type"],
        actual[2]["age"],
        actual[2]["loan_amount"],
    ) == (None, None, 5)
    quarantine = collect_by_key(
        spark.read.parquet(f"{out}/loan_history_quarantine"), "record_id"
    )
    assert (quarantine[2]["unparsed_columns"], quarantine[2]["raw_line"]) == (
        ["age", "monthly_income"],
        lines[2],
    )
    assert (
        quarantine[3]["unparsed_columns"]
        == quarantine[4]["unparsed_columns"]
        == [WRONG_FIELD_COUNT]
    )
    assert read_table(spark, out, "loan_history").count() == 1
    assert csv_path.read_bytes() == content


def test_read_csv_validates_every_file_header(spark, tmp_path):
    with pytest.raises(InputError, match="missing input"):
        read_csv(spark, str(tmp_path / "absent"), "category_codes")
    (tmp_path / "a.csv").write_text(
        "feature,note,code_label,code\njob,ignored,clerk,J1\n"
    )
    assert tuple(read_csv(spark, str(tmp_path), "category_codes").first())[:3] == (
        "J1",
        "job",
        "clerk",
    )
    (tmp_path / "b.csv").write_text("feature,note,label,code\njob,,cook,J2\n")
    with pytest.raises(InputError, match="missing columns .*code_label"):
        read_csv(spark, str(tmp_path / "b.csv"), "category_codes")
    with pytest.raises(InputError, match="missing columns"):
        read_csv(spark, str(tmp_path), "category_codes")


def test_merge_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, out
):
    target = VersionedTable(spark, out, "k int, n long")

    def merge_rows(rows, version):
        changes_df = create_df(spark, target.schema, rows)
        target.merge(
            changes_df,
            F.col("k") % 2,
            lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
            version,
        )

    def read_rows():
        return sorted(map(tuple, target.read().collect()))

    assert read_rows() == []
    merge_rows([(1, 1), (2, 1), (3, 1)], 0)
    merge_rows([(1, 10)], 1)
    merge_rows([(1, 10)], 1)
    assert read_rows() == [(1, 11), (2, 1), (3, 1)]
    assert [path.name for path in Path(out).glob("version=1/part=*")] == ["part=1"]

    # Simulate an interrupted merge: data files exist, but the _SUCCESS marker is missing.
    shutil.copytree(
        f"{out}/version=0",
        f"{out}/version=2",
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert read_rows() == [(1, 11), (2, 1), (3, 1)]
    merge_rows([(2, 5)], 2)
    merge_rows([], 3)
    assert read_rows() == [(1, 11), (2, 6), (3, 1)]
    assert sorted(folder.split(out)[1] for folder in target.superseded_folders()) == [
        "/version=0/part=0",
        "/version=0/part=1",
    ]
