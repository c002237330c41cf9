"""Inject hot keys, duplicates, nulls and edge-case values into the sample tables, within their data contracts.

All values here are synthetic.
"""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import TABLE_SCHEMAS
from tests.support import INF, NAN

# Rows that match on these columns are duplicates. Unlisted tables have a unique first column.
DEDUPLICATION_KEYS = {
    "applications": ("application_id", "revision"),
    "kyc_checks": ("kyc_reference_id",),
    "otp_attempts": ("attempt_id",),
    "bank_transactions": ("txn_id",),
    "score_requests": ("request_id",),
    "loan_scores": ("loan_id", "model_name"),
}
# To simulate skew, a third of each table's rows get the same value in these columns.
HOT_KEY_COLUMNS = {
    "applications": ("applicant_id", "account_id", "pan_number"),
    "kyc_checks": ("application_id",),
    "otp_attempts": ("session_id",),
    "bank_transactions": ("account_id",),
    "bureau_reports": ("applicant_id",),
    "loan_history": ("applicant_id", "average_bank_balance"),
    "loan_scores": ("estimated_pd",),
}
NON_NULLABLE_COLUMNS = {"applicant_id", "application_id", "session_id", "txn_type"}
UNMODIFIED_TABLES = ("category_codes", "otp_sessions")
EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "\N{NO-BREAK SPACE}x y\t",
        'a,"b"\r\nc\\',
        "\N{GRINNING FACE}" * 6,
        "\N{FULLWIDTH TILDE}",
    ],
    "double": [NAN, INF, -INF, 0.0, -1.0, 0.5, 0.2, 1.0, 1234.56],
    "bigint": [-1, 0, 7_000_000],
    "int": [-1, 0, 1, 2, 100_000],
    "decimal(14,2)": [Decimal("0.00"), Decimal("-0.01"), Decimal("99999999.99")],
    "array<struct<loan_type:string,emi:double>>": [
        [],
        [None],
        [{"emi": 0.1}, {"emi": 0.2}, {"emi": INF}, {}],
    ],
}
EDGE_CASE_FRACTION = 0.02


def write_edge_case_tables(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    hot_values: dict[str, object] = {}
    for table_name, columns in TABLE_SCHEMAS.items():
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        keys = DEDUPLICATION_KEYS.get(table_name, (next(iter(columns)),))
        rows = list(
            {
                tuple(row[key] for key in keys): row for row in source_table.to_pylist()
            }.values()
        )
        for column in HOT_KEY_COLUMNS.get(table_name, ()):
            hot_value = hot_values.setdefault(
                column, next(row[column] for row in reversed(rows) if row[column])
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        if table_name not in UNMODIFIED_TABLES:
            protected_columns = {
                *keys,
                *NON_NULLABLE_COLUMNS,
                *(["account_id"] if table_name == "bank_transactions" else []),
            }
            for column, data_type in columns.items():
                if column not in protected_columns and data_type != "timestamp":
                    for row in rng.sample(rows, round(len(rows) * EDGE_CASE_FRACTION)):
                        row[column] = rng.choice(
                            [None, *EDGE_CASE_VALUES.get(data_type, [])]
                        )
        if table_name in DEDUPLICATION_KEYS:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
