"""Account-level analysis of bank transactions: statements, income, spending and outliers.

Transactions are projected to a few narrow columns and aggregated by account and month before any sort, so the windows
here process one row per calendar month regardless of an account's transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import months_spanned, utc_month
from riskloom.functions.numbers import rounded_ratio, round_with_tolerance
from riskloom.functions.text import has_word
from riskloom.operators.quantiles import upper_fence, with_quartiles
from riskloom.operators.records import deduplicate
from riskloom.operators.skew import find_hot_keys

MONEY = "decimal(18,2)"
MAX_BROADCAST_ACCOUNTS = 2_000_000

# Keywords in a transaction description that identify a salary credit or a loan repayment.
SALARY_KEYWORDS = ("SALARY",)
REPAYMENT_KEYWORDS = ("EMI", "LOAN", "ECS")


def select_ledger_entries(transactions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the transaction columns needed for monthly totals. Also supports streaming DataFrames."""
    month = utc_month("posted_at").alias("month_start")
    return transactions.select(
        "txn_id", "account_id", month, "txn_type", _amount_in_cents(), *extra_cols
    )


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by account and month, omitting empty months. The input must be deduplicated."""
    return entries.groupBy("account_id", "month_start").agg(
        _sum_amount_if(F.col("txn_type") == "CREDIT").alias("credits"),
        _sum_amount_if(F.col("txn_type") == "DEBIT").alias("debits"),
        _sum_amount_if(F.col("txn_type") == "OPENING").alias("brought_forward"),
        F.count_if(F.col("txn_type") == "BOUNCE").alias("bounce_count"),
        F.count("*").alias("txn_count"),
    )


def build_monthly_statements(
    transactions: DataFrame,
    named_on: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ACCOUNTS,
) -> DataFrame:
    """Build one row per account and month from its first to its last, carrying the balance through empty months.

    If given, ``named_on`` filters to the accounts in its ``account_id`` column. A small list is broadcast and applied
    at the scan. A large one is joined to the monthly totals, where even a pooled account has only a few rows.
    """
    if named_on is not None and named_on.count() <= max_broadcast_rows:
        accounts = F.broadcast(named_on.select("account_id"))
        return build_monthly_statements(
            transactions.join(accounts, "account_id", "left_semi")
        )
    totals = monthly_totals(select_ledger_entries(transactions).distinct())
    if named_on is not None:
        totals = totals.join(named_on.select("account_id").distinct(), "account_id")
    return statements_from_totals(totals)


def statements_from_totals(
    totals: DataFrame, group_cols: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Add closing balances to ``monthly_totals`` and fill in missing months between an account's first and last.

    If ``totals`` holds multiple versions of an account's history, ``group_cols`` must uniquely identify each version.
    """
    window = Window.partitionBy(*group_cols).orderBy("month_start")
    net_change = F.col("brought_forward") + F.col("credits") - F.col("debits")
    last_covered_month = F.coalesce(
        F.add_months(F.lead("month_start").over(window), -1), "month_start"
    )

    def zero_if_gap_month(name: str, data_type: str) -> Column:
        return (
            F.when(F.col("months_on") == 0, F.col(name))
            .otherwise(0)
            .cast(data_type)
            .alias(name)
        )

    return (
        totals.withColumns(
            {
                "closing_balance": F.sum(net_change).over(window).try_cast(MONEY),
                "months_covered": months_spanned(
                    F.col("month_start"), last_covered_month
                ),
            }
        )
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), F.col("months_covered") - 1))
        )
        .select(
            *group_cols,
            F.add_months("month_start", F.col("months_on")).alias("month_start"),
            zero_if_gap_month("credits", MONEY),
            zero_if_gap_month("debits", MONEY),
            "closing_balance",
            zero_if_gap_month("bounce_count", "bigint"),
            zero_if_gap_month("txn_count", "bigint"),
        )
    )


def statements_from_series(accounts: DataFrame) -> DataFrame:
    """Explode a provider's per-account monthly ``credits``, ``debits`` and ``balances`` arrays into statement rows.

    The arrays may differ in length. ``bounce_count`` covers the whole period and is assigned to the first month.
    """
    array_cols = ("credits", "debits", "balances")
    series = [
        F.coalesce(name, F.array()).try_cast(f"array<{MONEY}>").alias(name)
        for name in array_cols
    ]
    months = F.posexplode_outer(F.arrays_zip(*array_cols)).alias("month_no", "month")
    return (
        accounts.select("account_id", "bounce_count", *series)
        .select("account_id", "bounce_count", months)
        .select(
            "account_id",
            "month.credits",
            "month.debits",
            F.col("month.balances").alias("closing_balance"),
            F.when(F.col("month_no") > 0, 0)
            .otherwise(F.col("bounce_count"))
            .alias("bounce_count"),
        )
    )


def summarise_statements(
    statements: DataFrame,
    group_cols: Sequence[str] = ("account_id",),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate average cash flows, income stability, balances, bounces and ``extra_aggs`` by ``group_cols``.

    Stability is 1 minus the coefficient of variation of monthly credits. It defaults to 1 when that is undefined (a
    single month or a non-positive average), so interpret it alongside ``avg_monthly_credits``.
    """
    credits = F.col("credits")
    debits = F.col("debits")
    balance = F.col("closing_balance")
    avg_credits = F.col("avg_monthly_credits")
    avg_debits = F.col("avg_monthly_debits")
    variation = F.when(avg_credits > 0, F.col("credit_deviation") / avg_credits)
    stability = round_with_tolerance(
        F.greatest(1 - F.coalesce(variation, F.lit(0.0)), F.lit(0.0)), 4
    )
    return (
        statements.groupBy(*group_cols)
        .agg(
            F.count(F.coalesce(credits, debits, balance))
            .cast("int")
            .alias("period_months"),
            _monthly_mean(credits).alias("avg_monthly_credits"),
            _monthly_mean(debits).alias("avg_monthly_debits"),
            F.when(
                F.count(credits) == F.count(debits), _monthly_mean(credits - debits)
            ).alias("avg_monthly_cashflow"),
            _monthly_mean(balance).alias("avg_monthly_balance"),
            F.min(balance).alias("min_monthly_balance"),
            F.count_if(credits > 0).cast("int").alias("salary_months_detected"),
            F.stddev_samp(credits).alias("credit_deviation"),
            F.count_if(balance < 0).cast("int").alias("negative_balance_frequency"),
            F.sum("bounce_count").alias("bounce_count"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .select(
            *group_cols,
            "period_months",
            "avg_monthly_credits",
            "avg_monthly_debits",
            "avg_monthly_cashflow",
            "avg_monthly_balance",
            "min_monthly_balance",
            "salary_months_detected",
            F.when(avg_credits.isNotNull(), stability).alias("income_stability_score"),
            F.when(avg_debits != 0, rounded_ratio(avg_debits, avg_credits, 4)).alias(
                "expense_to_income_ratio"
            ),
            "negative_balance_frequency",
            "bounce_count",
            *extra_aggs,
        )
    )


def detect_salary_and_repayments(transactions: DataFrame) -> DataFrame:
    """Estimate each account's monthly salary, loan repayments and other spending from transaction descriptions."""
    txn_type = F.col("txn_type")
    description = F.col("description")
    category = (
        F.when(
            (txn_type == "CREDIT") & has_word(description, SALARY_KEYWORDS), "salary"
        )
        .when((txn_type == "DEBIT") & has_word(description, REPAYMENT_KEYWORDS), "emi")
        .when(txn_type == "DEBIT", "expense")
        .when(txn_type == "CHEQUE_RETURN", "returned")
    )
    month = utc_month("posted_at").alias("month_start")
    totals = (
        deduplicate(
            transactions,
            "txn_id",
            "account_id",
            month,
            category.alias("kind"),
            _amount_in_cents(),
        )
        .groupBy("account_id", "month_start")
        .agg(
            *[
                _sum_amount_if(F.col("kind") == name).alias(name)
                for name in ("salary", "emi", "expense")
            ],
            F.count_if(F.col("kind") == "returned").alias("returned"),
        )
    )
    period = months_spanned(F.min("month_start"), F.max("month_start"))
    salary_months = F.count_if(F.col("salary") > 0).cast("int")
    frequency = (
        F.when(salary_months == 0, "UNKNOWN")
        .when(salary_months == period, "MONTHLY")
        .otherwise("IRREGULAR")
    )
    return totals.groupBy("account_id").agg(
        period.alias("period_months"),
        salary_months.alias("salary_months"),
        frequency.alias("salary_frequency"),
        _per_month(F.sum("salary"), period).alias("avg_salary_credit"),
        _per_month(F.sum("emi"), period).alias("detected_emi_payments"),
        _per_month(F.sum("expense"), period).alias("avg_monthly_expenses"),
        F.sum("returned").alias("inward_cheque_returns"),
    )


def find_large_outliers(transactions: DataFrame) -> DataFrame:
    """Return credits and debits above the upper IQR fence for their account and transaction type."""
    keys = ["account_id", "txn_type"]
    payments = transactions.filter(
        F.col("txn_type").isin("CREDIT", "DEBIT") & (F.col("amount") > 0)
    )
    # With integer cents, quartiles and fences are multiples of 1/8, which doubles represent exactly.
    in_cents = deduplicate(payments, "txn_id", *keys, "amount").withColumn(
        "value", _amount_in_cents().cast("double")
    )
    return (
        with_quartiles(in_cents, keys, find_hot_keys(payments, *keys))
        .filter(F.col("value") > upper_fence())
        .select(
            "txn_id",
            *keys,
            "amount",
            (upper_fence() / 100).alias("upper_fence"),
            F.col("value_count").alias("group_count"),
        )
    )


def _amount_in_cents() -> Column:
    """Convert the amount to integer cents, which sum as exactly as decimals and several times faster."""
    return (F.col("amount") * 100).cast("long").alias("cents")


def cents_to_money(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).try_cast(MONEY)


def _sum_amount_if(condition: Column) -> Column:
    return cents_to_money(
        F.try_sum(F.coalesce(F.when(condition, F.col("cents")), F.lit(0)))
    )


def _per_month(total: Column, months: Column) -> Column:
    # Narrow the operand types so the quotient keeps enough decimal scale to round exactly.
    return F.round(
        F.try_divide(total.try_cast("decimal(24,2)"), months.cast("int")), 2
    ).try_cast(MONEY)


def _monthly_mean(amount: Column) -> Column:
    return _per_month(F.sum(amount), F.count(amount))
