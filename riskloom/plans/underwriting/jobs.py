"""Underwriting jobs. Identity verification determines whether an application is scored, but is never a model input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_month
from riskloom.functions.finance import (
    STANDARD_RULES,
    LendingRules,
    is_valid_bureau_score,
)
from riskloom.functions.numbers import is_binary, percent
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.models.encoding import VECTOR_COL, with_dense_features
from riskloom.models.imputation import Imputation
from riskloom.models.matrix import build_vector_checks
from riskloom.models.underwriting import estimate_default_risk, split_applications
from riskloom.operators.affordability import (
    FINANCIAL_FIELDS,
    hot_applicants,
    with_bank_summary,
    with_bureau_report,
    with_debt_analysis,
    with_foir,
    with_income_verification,
    with_obligations,
)
from riskloom.operators.associations import default_rates_by_code, find_optimal_cutoffs
from riskloom.operators.features import BUREAU_FEATURES, build_feature_table, with_age
from riskloom.operators.gates import evaluate_checks, expect_equal, require_passed
from riskloom.operators.offers import STANDARD_PRICING, Pricing, price_offers
from riskloom.operators.ranking import model_quality
from riskloom.operators.skew import find_hot_keys
from riskloom.plans.inputs import (
    read_account_summaries,
    read_forms,
    read_identified_forms,
)
from riskloom.runtime import run_concurrently, materialize, resolve_output_folder
from riskloom.sources.datasets import LABEL
from riskloom.sources.tables import read_table, write_table, write_tables

# A credit history shorter than this many months is a thin file: insufficient for a lending decision.
THIN_HISTORY_MONTHS = 12

_IDENTITY_RESULT_COLUMNS = ("identity_status", "route", "issues", "identity_remarks")
_ASSESSMENT_COLUMNS = (
    "detected_income",
    "income_status",
    "projected_dti",
    "assessment",
    "foir",
    "credit_score",
    "score_band",
)
_BUDGET_COLUMNS = (
    "monthly_income_declared",
    "monthly_expenses",
    "total_existing_emi",
    "loan_tenure_months",
    "foir_status",
)


def applicant_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's exact age on the application date, and report its source."""
    return with_age(read_forms(spark, data_dir)).select(
        "application_id", "age", "age_source"
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every application's 22 credit-risk features from its form, bank account and credit report."""
    forms_df = materialize(
        with_age(read_forms(spark, data_dir)).select(*FINANCIAL_FIELDS, "age")
    )
    return build_feature_table(_with_finances(forms_df, data_dir), "application_id")


def eligibility_funnel(
    spark: SparkSession, data_dir: str, rules: LendingRules = STANDARD_RULES
) -> DataFrame:
    """Count the applications per month that pass each successive check: identity, income and debt."""
    passed_df, blocked_df = _split_by_identity_route(spark, data_dir)
    status = F.col("identity_status")
    is_income_verified = F.col("income_status") == "PASS"
    return (
        _assess_affordability(passed_df, data_dir, rules)
        .select("submitted_at", "identity_status", "income_status", "assessment")
        .unionByName(
            blocked_df.select("submitted_at", "identity_status"),
            allowMissingColumns=True,
        )
        .groupBy(utc_month("submitted_at").alias("month_start"))
        .agg(
            F.count("*").alias("submitted"),
            F.count_if(status == "FAIL").alias("halted"),
            F.count_if(status == "MANUAL_REVIEW").alias("in_review"),
            F.count_if(status == "PASS").alias("eligible"),
            F.count_if(is_income_verified).alias("income_verified"),
            F.count_if(
                is_income_verified
                & F.col("assessment").isin("LOW_DEBT", "MODERATE_DEBT")
            ).alias("affordable"),
        )
        .withColumn("eligible_pct", percent(F.col("eligible"), F.col("submitted")))
    )


def application_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LendingRules = STANDARD_RULES,
) -> DataFrame:
    """Route applications by identity status, and run the financial checks on those eligible for scoring.

    Each application is written to exactly one of the tables ``features``, ``review_queue`` and ``halted_queue``.
    """
    passed_df, blocked_df = _split_by_identity_route(spark, data_dir)
    assessed_df = materialize(
        _assess_affordability(passed_df, data_dir, rules).drop(
            "open_loans", "income_remarks"
        )
    )
    remarks = F.col("identity_remarks").alias("remarks")
    queue_df = blocked_df.select(
        "application_id", "submitted_at", "route", "issues", remarks
    )
    write_tables(
        resolve_output_folder(spark, output_dir, "application_workflow"),
        {
            "features": build_feature_table(assessed_df, "application_id"),
            "review_queue": queue_df.filter(F.col("route") == "REVIEW"),
            "halted_queue": queue_df.filter(F.col("route") == "HALTED"),
        },
    )
    routing_columns = ("application_id", "identity_status", "route")
    return assessed_df.select(*routing_columns, *_ASSESSMENT_COLUMNS).unionByName(
        blocked_df.select(*routing_columns), allowMissingColumns=True
    )


def underwrite_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Underwrite raw applications: verify identity, train a risk model on labelled rows, and apply the policy.

    Writes the result as ``decisions``.
    """
    passed_df, blocked_df = _split_by_identity_route(spark, data_dir)
    columns = (
        "application_id",
        "identity_status",
        "split_name",
        "estimated_pd",
        "risk_tier",
        "decision",
    )
    scored_df = _underwrite(
        _with_finances(passed_df, data_dir), policy, "identity_status"
    ).select(*columns)
    blocked_decision = F.when(F.col("route") == "REVIEW", "IDENTITY REVIEW").otherwise(
        "HALTED"
    )
    unscored_df = blocked_df.select(
        "application_id", "identity_status", blocked_decision.alias("decision")
    )
    decisions_df = scored_df.unionByName(unscored_df, allowMissingColumns=True)
    return write_table(
        decisions_df,
        resolve_output_folder(spark, output_dir, "underwrite_applications"),
        "decisions",
    )


def price_loan_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pricing: Pricing = STANDARD_PRICING,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute a risk-based interest rate and an affordable loan amount for every applicant who is not rejected.

    Writes the result as ``offers``.
    """
    passed_df, _ = _split_by_identity_route(spark, data_dir)
    budget = F.struct(*_BUDGET_COLUMNS, "loan_amount_requested")
    assessed_df = _assess_affordability(passed_df, data_dir, STANDARD_RULES).withColumn(
        "budget", budget
    )
    decisions_df = _underwrite(assessed_df, policy, "budget").select(
        "application_id", "estimated_pd", "decision", "budget.*"
    )
    return write_table(
        price_offers(decisions_df, pricing),
        resolve_output_folder(spark, output_dir, "price_loan_offers"),
        "offers",
    )


def impute_and_prune_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess identity-verified applications: impute missing values, drop redundant features, scale and encode.

    Writes the labelled ``matrix``, the ``feature_names``, the check results (``gates``) and the fitted preprocessing.
    """
    passed_df, _ = _split_by_identity_route(spark, data_dir)
    non_feature_columns = ("application_id", LABEL)
    folder = resolve_output_folder(spark, output_dir, "impute_and_prune_features")
    features_df = _build_model_inputs(
        _with_finances(passed_df, data_dir), *non_feature_columns
    )
    split_df, _ = split_applications(features_df)
    imputer = Imputation.fit(
        split_df.filter(F.col("split_name") == "train").drop(
            *non_feature_columns, "split_name"
        )
    )
    encoded_df = imputer.encode(split_df, "application_id").select(
        *non_feature_columns, "split_name", "imputed_count", VECTOR_COL
    )
    matrix_df = write_table(encoded_df, folder, "matrix", partition_by="split_name")
    checks = {
        "rows_kept": expect_equal(F.count("*"), passed_df.count()),
        **build_vector_checks(imputer.encoding),
    }
    reports = {
        "feature_names": imputer.encoding.feature_names(),
        "gates": evaluate_checks(matrix_df, checks),
    }
    require_passed(write_tables(folder, reports)["gates"])
    imputer.save(spark, folder)
    dropped_features = (
        F.lit(list(imputer.dropped)).cast("array<string>").alias("dropped_features")
    )
    return with_dense_features(matrix_df).select(
        "application_id", "split_name", "imputed_count", dropped_features, "features"
    )


def review_rule_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LendingRules = STANDARD_RULES,
) -> DataFrame:
    """Compare the rule thresholds for the three affordability metrics with the cutoffs that best separate defaults.

    Writes the default rate for each current rule verdict as ``verdict_default_rates``.
    """
    passed_df, _ = _split_by_identity_route(spark, data_dir)
    thresholds = {
        "difference_pct": rules.income_review_pct,
        "projected_dti": rules.high_debt,
        "foir": rules.foir_borderline,
    }
    verdict_columns = ("income_status", "assessment", "foir_status")
    assessed_df = _assess_affordability(
        passed_df.filter(is_binary(F.col(LABEL))), data_dir, rules
    )
    labelled_df = materialize(assessed_df.select(LABEL, *thresholds, *verdict_columns))
    rates_df = default_rates_by_code(labelled_df, verdict_columns).drop(
        "share_pct", "labelled_count"
    )
    report_df = rates_df.withColumnsRenamed(
        {"feature": "rule", "code": "verdict", "row_count": "applications"}
    )
    write_table(
        report_df,
        resolve_output_folder(spark, output_dir, "review_rule_thresholds"),
        "verdict_default_rates",
    )
    return find_optimal_cutoffs(labelled_df, thresholds)


def thin_file_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score thin-file applicants using bank behaviour, income and employment features.

    Returns one row per identity-verified application with no bureau report, no score or a short history. The only
    bureau feature is a thin-file flag, so the model can learn from all identity-verified applications. Without a bank
    statement there is insufficient evidence to approve, so the best outcome is a manual review. Writes ``decisions``,
    and ``hold_out_quality`` as measured on the thin files in the test split.
    """
    passed_df, _ = _split_by_identity_route(spark, data_dir)
    history_months = F.coalesce("credit_history_length_months", F.lit(0))
    reason = (
        F.when(F.col("report_id").isNull(), "no_report")
        .when(~is_valid_bureau_score(F.col("credit_score")), "no_score")
        .when(history_months < THIN_HISTORY_MONTHS, "short_history")
    )
    non_feature_columns = (
        "application_id",
        "thin_file_reason",
        "has_bank_statement",
        LABEL,
    )
    flagged_df = _with_finances(passed_df, data_dir).withColumns(
        {
            "thin_file_reason": reason,
            "has_bank_statement": F.col("period_months").isNotNull(),
        }
    )
    is_thin_file = F.isnotnull("thin_file_reason").cast("int")
    features_df = (
        build_feature_table(flagged_df, *non_feature_columns)
        .drop(*BUREAU_FEATURES)
        .withColumn("is_thin_file", is_thin_file)
    )
    thin_file_df = estimate_default_risk(
        materialize(features_df), features_df.drop(*non_feature_columns).columns
    ).dropna(subset="thin_file_reason")

    estimated_pd = F.col("estimated_pd")
    needs_review = (policy.tier(estimated_pd) == "LOW") & ~F.col("has_bank_statement")
    decision = F.when(needs_review, "MANUAL REVIEW").otherwise(
        policy.decision(estimated_pd)
    )
    folder = resolve_output_folder(spark, output_dir, "thin_file_scoring")
    decisions_df = write_table(
        thin_file_df.withColumns(
            {"risk_tier": policy.tier(estimated_pd), "decision": decision}
        ),
        folder,
        "decisions",
    )
    write_table(
        model_quality(
            decisions_df.filter(F.col("split_name") == "test"), ["split_name"]
        ),
        folder,
        "hold_out_quality",
    )
    return decisions_df


def _split_by_identity_route(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the applications eligible for scoring, and those queued for review or halted."""
    forms_df = with_age(read_identified_forms(spark, data_dir))
    routed_df = materialize(
        forms_df.select(*FINANCIAL_FIELDS, "age", LABEL, *_IDENTITY_RESULT_COLUMNS)
    )
    is_eligible = F.col("route") == "SCORING"
    return routed_df.filter(is_eligible), routed_df.filter(~is_eligible)


def _with_finances(
    forms_df: DataFrame,
    data_dir: str,
    rules: LendingRules = STANDARD_RULES,
    *extra_bureau_columns: str,
) -> DataFrame:
    """Enrich materialized forms with bureau features, ``extra_bureau_columns``, bank summaries and income checks."""
    spark = forms_df.sparkSession
    report_columns = (
        "report_id",
        "applicant_id",
        "pulled_at",
        *BUREAU_FEATURES,
        *extra_bureau_columns,
    )
    reports_df = materialize(
        read_table(spark, data_dir, "bureau_reports").select(*report_columns)
    )
    hot_applicant_keys, hot_account_keys, summaries_df = run_concurrently(
        spark,
        [
            partial(hot_applicants, forms_df, reports_df),
            partial(find_hot_keys, forms_df, "account_id"),
            partial(read_account_summaries, spark, data_dir, named_on=forms_df),
        ],
    )
    return (
        forms_df.transform(with_bureau_report, reports_df, hot_applicant_keys)
        .transform(with_bank_summary, summaries_df, hot_account_keys)
        .transform(with_income_verification, rules)
    )


def _build_model_inputs(forms_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    # Bureaus use -1 or 999 as "no score" sentinels. Set them to null so they are not treated as extreme scores.
    score = F.when(is_valid_bureau_score(F.col("credit_score")), F.col("credit_score"))
    return materialize(
        build_feature_table(forms_df, *passthrough_columns).withColumn(
            "credit_score", score
        )
    )


def _underwrite(
    forms_df: DataFrame, policy: RiskPolicy, *passthrough_columns: str
) -> DataFrame:
    non_feature_columns = ("application_id", LABEL, *passthrough_columns)
    estimated_pd = F.col("estimated_pd")
    features_df = _build_model_inputs(forms_df, *non_feature_columns)
    scored_df = estimate_default_risk(
        features_df, features_df.drop(*non_feature_columns).columns
    )
    return scored_df.withColumns(
        {
            "risk_tier": policy.tier(estimated_pd),
            "decision": policy.decision(estimated_pd),
        }
    )


def _assess_affordability(
    forms_df: DataFrame, data_dir: str, rules: LendingRules
) -> DataFrame:
    return (
        _with_finances(forms_df, data_dir, rules, "open_loans")
        .transform(with_obligations)
        .transform(with_debt_analysis, rules)
        .transform(with_foir, rules)
    )
