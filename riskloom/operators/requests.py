"""Parse raw decision requests into typed, validated model inputs.

Validation and projection are row-wise and do not deduplicate. Callers deduplicate after selecting the columns they
need, which avoids shuffling the request payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import translate
from riskloom.functions.numbers import is_finite
from riskloom.functions.payloads import (
    extract_all_tokens,
    extract_field_names,
    is_non_finite_token,
    mark_json_values,
    extract_named_tokens,
    extract_token_digits,
    parse_number_token,
    parse_string_token,
)
from riskloom.operators.codes import CodeLookup, label_column
from riskloom.operators.records import deduplicate
from riskloom.operators.reshape import with_optimiser_barrier, literal_table
from riskloom.sources.datasets import CREDIT_CASES

# Inclusive (min, max) bounds for each numerical feature.
ALLOWED_RANGES = {
    "duration_in_months": (1, 120),
    "credit_amount": (100, 200_000),
    "installment_rate_pct_disposable_income": (1, 4),
    "present_residence_since": (1, 4),
    "age_years": (18, 100),
    "existing_credits_count": (1, 4),
    "people_liable_maintenance": (1, 2),
}

MALFORMED = "payload:malformed"


def validate(requests: DataFrame, codes: CodeLookup) -> DataFrame:
    """Add the 20 typed features and ``errors``, a sorted array of all violations as ``feature:reason``."""
    parsed = _with_tokens(requests).withColumns(
        {
            **{
                name: parse_number_token(_token(name))
                for name in CREDIT_CASES.numerical
            },
            **{
                name: parse_string_token(_token(name))
                for name in CREDIT_CASES.categorical
            },
        }
    )
    violations = F.sort_array(
        F.array_compact(F.array(*[_violation(name) for name in CREDIT_CASES.features]))
    )
    errors = F.when(F.col("tokens").isNull(), F.array(F.lit(MALFORMED))).otherwise(
        violations
    )
    return codes.with_labels(parsed, CREDIT_CASES.categorical, "request_id").select(
        *requests.columns,
        *CREDIT_CASES.features,
        with_optimiser_barrier(errors).alias("errors"),
    )


def get_valid_inputs(requests: DataFrame, codes: CodeLookup) -> DataFrame:
    """Return the requests that pass validation, with their typed features."""
    return validate(requests, codes).filter(F.array_size("errors") == 0).drop("errors")


def project(requests: DataFrame) -> DataFrame:
    """Return the 20 typed, unvalidated features in training order, plus the missing field count and extra fields."""

    def parse_feature(name: str) -> Column:
        if name in CREDIT_CASES.categorical:
            return F.coalesce(
                parse_string_token(_token(name)), extract_token_digits(_token(name))
            )
        number = parse_number_token(_token(name))
        return F.when(is_finite(number), number)

    expected_fields = F.lit(CREDIT_CASES.features)
    return (
        _with_tokens(requests)
        .withColumn(
            "names", with_optimiser_barrier(extract_field_names(F.col("marked")))
        )
        .select(
            "request_id",
            F.col("tokens").isNull().alias("is_malformed"),
            *[parse_feature(name).alias(name) for name in CREDIT_CASES.features],
            F.array_size(F.array_except(expected_fields, "names")).alias(
                "absent_count"
            ),
            F.sort_array(F.array_except("names", expected_fields)).alias(
                "extra_fields"
            ),
        )
    )


def review_field_types(requests: DataFrame) -> DataFrame:
    """Infer each field's role from the deduplicated requests and compare it with the declared role.

    A single non-numeric value makes a field categorical.
    """
    token = F.col("value")
    is_number = parse_number_token(token).isNotNull() | is_non_finite_token(token)
    observed_fields = (
        deduplicate(requests, "request_id", "payload")
        .select(F.inline(extract_all_tokens(mark_json_values(F.col("payload")))))
        .select(
            parse_string_token(F.col("key")).alias("field_name"),
            token.isNull().alias("is_null"),
            is_number.alias("is_number"),
        )
    )
    declared_fields = literal_table(
        requests.sparkSession, [{"field_name": name} for name in CREDIT_CASES.features]
    )
    roles = {name: CREDIT_CASES.roles[name] for name in CREDIT_CASES.features}
    inferred_role = F.when(F.col("other_count") > 0, "categorical").when(
        F.col("numeric_count") > 0, "numerical"
    )
    return (
        observed_fields.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.count_if("is_null").alias("null_count"),
            F.count_if("is_number").alias("numeric_count"),
            F.count_if(~F.col("is_number")).alias("other_count"),
        )
        .withColumn("inferred_role", inferred_role.otherwise("empty"))
        .withColumn(
            "declared_role",
            F.coalesce(translate(F.col("field_name"), roles), F.lit("undeclared")),
        )
        .withColumn("is_mismatch", F.col("inferred_role") != F.col("declared_role"))
    )


def _with_tokens(requests: DataFrame) -> DataFrame:
    tokens = with_optimiser_barrier(
        extract_named_tokens(F.col("marked"), CREDIT_CASES.features)
    )
    return requests.withColumn("marked", mark_json_values(F.col("payload"))).withColumn(
        "tokens", tokens
    )


def _token(name: str) -> Column:
    return F.col("tokens")[name]


def _violation(name: str) -> Column:
    reason = F.when(_token(name).isNull(), f"{name}:missing")
    if name in CREDIT_CASES.categorical:
        return reason.when(F.col(label_column(name)).isNull(), f"{name}:unknown_code")
    return (
        reason.when(F.col(name).between(*ALLOWED_RANGES[name]), None)
        .when(F.col(name).isNotNull(), f"{name}:out_of_range")
        .when(is_non_finite_token(_token(name)), f"{name}:not_finite")
        .otherwise(f"{name}:not_numeric")
    )
