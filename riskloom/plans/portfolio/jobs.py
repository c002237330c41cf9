"""Decision and portfolio jobs. Risk policies are configurable and default to the lender's usual cut-offs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.policy import (
    CAUTIOUS_POLICY,
    INCLUSIVE_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    RiskPolicy,
)
from riskloom.models.artifacts import PRODUCTION_LEARNER
from riskloom.models.learners import LOAN_LEARNERS, predict
from riskloom.models.linear import HOUSE_SCORECARD, Scorecard
from riskloom.operators import portfolio
from riskloom.operators.decisions import (
    audit_decisions,
    decide,
    decide_delivered,
    decision_gates,
)
from riskloom.operators.gates import require_passed
from riskloom.operators.restatement import RecalibrationResult
from riskloom.plans.inputs import (
    read_labelled_scores,
    read_feature_matrix,
    read_valid_scores,
)
from riskloom.runtime import materialize, resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES, LABEL, LOAN_HISTORY
from riskloom.sources.tables import read_table, write_table, write_tables

STRESS_POLICIES = {"strict": STRICT_POLICY, "cautious": CAUTIOUS_POLICY}

# Recalibration is fitted on loans scored before FIT_BEFORE. Loans scored from TEST_BEFORE on are too recent to test it.
FIT_BEFORE = datetime(2025, 7, 1, tzinfo=UTC)
TEST_BEFORE = datetime(2025, 10, 1, tzinfo=UTC)


def apply_risk_policy(
    spark: SparkSession,
    data_dir: str,
    policy: RiskPolicy = STANDARD_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Map each input probability to a risk score, tier and decision, or report why it is invalid.

    If ``strict`` is set, an invalid probability fails the job.
    """
    return decide_delivered(read_table(spark, data_dir, "loan_scores"), policy, strict)


def scorecard_decisions(
    spark: SparkSession,
    data_dir: str,
    scorecard: Scorecard = HOUSE_SCORECARD,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Assign a decision to each loan in the loan history table using a fixed scorecard, without training."""
    loans_df = read_table(spark, data_dir, LOAN_HISTORY.name)
    return decide(
        loans_df.select(
            LOAN_HISTORY.row_id, scorecard.probability().alias("estimated_pd")
        ),
        policy,
    )


def decide_loan_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = STRICT_POLICY,
) -> DataFrame:
    """Score the valid loan history rows with the baseline model and apply ``policy`` (strict by default).

    Writes ``test_decisions``, their ``decision_shares``, and the feature and decision quality checks as ``gates``.
    """
    matrix = read_feature_matrix(spark, data_dir, LOAN_HISTORY)
    decisions_df = materialize(
        decide(
            matrix.predictions(matrix.fit(LOAN_LEARNERS["logistic"])),
            policy,
            pd_digits=4,
        )
    )
    test_df = decisions_df.filter(F.col("split_name") == "test")
    gates_df = matrix.gates().unionByName(decision_gates(decisions_df))
    reports = {
        "test_decisions": test_df,
        "decision_shares": audit_decisions(test_df),
        "gates": gates_df,
    }
    require_passed(
        write_tables(
            resolve_output_folder(spark, output_dir, "decide_loan_history"), reports
        )["gates"]
    )
    return decisions_df


def audit_credit_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = INCLUSIVE_POLICY,
) -> DataFrame:
    """Score the credit hold-out set with the production model and report observed defaults per decision.

    Cut-offs apply to the rounded PD because auditors see only that reported value. Writes ``test_decisions``.
    """
    matrix = read_feature_matrix(spark, data_dir, CREDIT_CASES)
    scores_df = predict(matrix.fit(PRODUCTION_LEARNER), matrix.held_out())
    rounded_df = decide(
        scores_df.select(matrix.row_id, LABEL, "estimated_pd"), pd_digits=4
    )
    pd_col = F.col("estimated_pd")
    tiered_df = rounded_df.withColumns(
        {"risk_tier": policy.tier(pd_col), "decision": policy.decision(pd_col)}
    )
    decisions_df = write_table(
        tiered_df,
        resolve_output_folder(spark, output_dir, "audit_credit_decisions"),
        "test_decisions",
    )
    require_passed(decision_gates(decisions_df))
    return audit_decisions(decisions_df).withColumnRenamed("decided_rows", "test_rows")


def portfolio_segmentation(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = STANDARD_POLICY
) -> DataFrame:
    """Segment each model's loans by risk tier and compare predicted and observed default rates per tier."""
    return portfolio.segment_by_tier(read_valid_scores(spark, data_dir), policy=policy)


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's risk score distribution separately for repaid and defaulted loans."""
    return portfolio.score_distribution(read_labelled_scores(spark, data_dir))


def expected_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate expected credit loss by model and tier, and write the non-null per-loan losses as ``loan_losses``."""
    scores_df = read_valid_scores(spark, data_dir, "exposure", "loss_given_default")
    losses_df = materialize(portfolio.with_expected_loss(scores_df, policy))
    write_table(
        losses_df.dropna(subset="expected_loss"),
        resolve_output_folder(spark, output_dir, "expected_loss"),
        "loan_losses",
    )
    return portfolio.total_expected_loss(losses_df)


def recalibrate_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: datetime = FIT_BEFORE,
    test_before: datetime = TEST_BEFORE,
) -> DataFrame:
    """Recalibrate each model on older loans, select the best method on out-of-time data, and restate expected loss.

    Writes ``selected_mappings``, ``isotonic_points`` for any isotonic mappings selected, and ``restated_loans``.
    """
    loans_df = materialize(
        read_valid_scores(
            spark, data_dir, "scored_at", "exposure", "loss_given_default"
        )
    )
    recalibration = RecalibrationResult.fit(loans_df, fit_before, test_before)
    tables = {
        "selected_mappings": recalibration.selected_curves(),
        "isotonic_points": recalibration.selected_points(),
        "restated_loans": recalibration.restate(loans_df),
    }
    write_tables(
        resolve_output_folder(spark, output_dir, "recalibrate_portfolio"), tables
    )
    return recalibration.comparison


def policy_stress_test(
    spark: SparkSession,
    data_dir: str,
    alternatives: Mapping[str, RiskPolicy] = STRESS_POLICIES,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Report decision migrations under stricter cut-offs, including the number of defaults affected."""
    return portfolio.policy_migrations(
        read_valid_scores(spark, data_dir), alternatives, current=policy
    )


def fairness_audit(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare each model's approval and error rates across sex and marital-status groups."""
    scores_df = read_valid_scores(spark, data_dir, "personal_status_sex")
    return portfolio.fairness_by_group(scores_df, "personal_status_sex", policy=policy)
