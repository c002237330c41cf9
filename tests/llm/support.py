"""Helpers for building small test corpora. All text, including any PII and toxic language, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.grouping import BROADCAST_ROWS_CONF_KEY
from tests.support import CLUSTER_LIKE_CONF, create_df

NO_BROADCAST_SETTINGS = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_ROWS_CONF_KEY: "-1",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key size count copies block part bucket spans score kept words draw rank shard slot doc held_out a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "é É   😀\x00 " * 30,
    "x" * 5_000,
    generate_text(99, 30_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run the packaged ``<query_name>.sql`` in DuckDB against the tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(
            connection.sql(
                files("riskloom.llm")
                .joinpath(f"{query_name}.sql")
                .read_text(encoding="utf-8")
            )
        )
