"""Tests for physical plan properties that affect scalability."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.models.encoding import VECTOR_COL, Encoding
from riskloom.plans.catalog import discover_jobs
from riskloom.runtime import materialize
from tests.support import settings


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def explain_job(job_name, mode="simple", input_dir=tiny_dir):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            discover_jobs()[job_name](spark, input_dir).explain(mode)
        return capsys.readouterr().out

    return explain_job


def get_scanned_columns(formatted_plan):
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", formatted_plan))
        )
    )


def test_encoding_codegen_stays_within_jit_method_size_limit(spark, capsys):
    numeric_cols = [(F.col("id") % (n + 2)).alias(f"number_{n}") for n in range(7)]
    categorical_cols = [
        F.when(F.col("id") > n, F.col("id") % 4).cast("string").alias(f"code_{n}")
        for n in range(20)
    ]
    df = materialize(spark.range(100).select("id", *numeric_cols, *categorical_cols))
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        Encoding.fit(df.drop("id")).encode(df, "id").select("id", VECTOR_COL).explain(
            "codegen"
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
