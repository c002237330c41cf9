"""Example-based tests for bank statements, obligations and debt analysis."""

from datetime import date
from decimal import Decimal

from riskloom.functions.finance import LendingRules
from riskloom.operators import banking
from riskloom.operators.affordability import (
    with_debt_analysis,
    with_foir,
    with_obligations,
)
from tests.support import NAN, at, create_df, collect_by_key, records, table

SERIES_SCHEMA = "account_id long, credits array<double>, debits array<double>, balances array<double>, bounce_count long"
FORMS_SCHEMA = (
    "application_id long, monthly_income_declared double, loan_amount_requested double, loan_tenure_months int, "
    "existing_emi_monthly double, monthly_expenses double, open_loans array<struct<emi:double>>"
)


def create_transactions_df(spark, transactions):
    rows = [
        (
            txn_id,
            account_id,
            at(days=day),
            at(days=400),
            txn_type,
            amount and Decimal(amount),
            None,
        )
        for txn_id, (account_id, day, txn_type, amount) in enumerate(transactions)
    ]
    return table(spark, "bank_transactions", rows + rows[:2])


def test_months_without_transactions_carry_balance_forward(spark):
    transactions = [
        (1, 0, "OPENING", "-50"),
        (1, 3, "CREDIT", "200"),
        (1, 95, "DEBIT", "30"),
        (1, 96, "BOUNCE", "999"),
    ]
    statements_df = banking.build_monthly_statements(
        create_transactions_df(spark, [*transactions, (1, 97, "CREDIT", None)])
    )
    assert sorted(tuple(row.values())[1:] for row in records(statements_df)) == [
        (date(2025, 1, 1), 200, 0, 150, 0, 2),
        (date(2025, 2, 1), 0, 0, 150, 0, 0),
        (date(2025, 3, 1), 0, 0, 150, 0, 0),
        (date(2025, 4, 1), 0, 30, 120, 1, 3),
    ]


def test_monthly_averages_round_half_away_from_zero(spark):
    transactions = [(1, 0, "CREDIT", "0.01"), (1, 40, "DEBIT", "0.02")]
    (summary,) = records(
        banking.summarise_statements(
            banking.build_monthly_statements(
                create_transactions_df(spark, transactions)
            )
        )
    )
    assert (summary["avg_monthly_credits"], summary["avg_monthly_cashflow"]) == (
        Decimal("0.01"),
        Decimal("-0.01"),
    )


def test_summarises_monthly_series(spark):
    credits = [78000, 79000, 78500, 80000, 79500, 78000]
    debits = [50000, 52000, 48000, 55000, 51000, 49000]
    accounts = [
        (1, credits, debits, [30000, -10, 32000], 2),
        (2, [0, 0, 900], [100], None, 0),
        (3, [0, 0], [5, 5], [], 0),
        (4, None, None, None, 1),
    ]
    statements_df = banking.statements_from_series(
        create_df(spark, SERIES_SCHEMA, accounts)
    )
    summaries = collect_by_key(
        banking.summarise_statements(statements_df), "account_id"
    )
    stable, volatile, no_income, no_history = (
        summaries[account_id] for account_id in (1, 2, 3, 4)
    )
    assert (stable["avg_monthly_credits"], stable["avg_monthly_cashflow"]) == (
        Decimal("78833.33"),
        28000,
    )
    assert (stable["income_stability_score"], stable["expense_to_income_ratio"]) == (
        0.9896,
        0.6448,
    )
    assert (
        stable["period_months"],
        stable["negative_balance_frequency"],
        stable["bounce_count"],
    ) == (6, 1, 2)
    assert (volatile["income_stability_score"], volatile["avg_monthly_cashflow"]) == (
        0,
        None,
    )
    assert (
        no_income["income_stability_score"],
        no_income["expense_to_income_ratio"],
    ) == (1, None)
    assert (
        no_history["period_months"],
        no_history["income_stability_score"],
        no_history["bounce_count"],
    ) == (0, None, 1)


def test_amount_equal_to_upper_fence_is_not_an_outlier(spark):
    base_amounts = ["0.10", "0.10", "0.20", "0.30"]
    transactions = [
        (account_id, 0, "DEBIT", amount)
        for account_id, max_amount in ((1, "0.60"), (2, "0.61"))
        for amount in [*base_amounts, max_amount]
    ]
    (outlier,) = records(
        banking.find_large_outliers(create_transactions_df(spark, transactions))
    )
    assert (outlier["account_id"], outlier["upper_fence"], outlier["group_count"]) == (
        2,
        0.6,
        5,
    )


def test_debt_analysis_prefers_bureau_data_and_falls_back_to_declared_emi(spark):
    loans = [
        {"emi": 20000.0},
        {"emi": 8000.0},
        {"emi": 7000.0},
        {"emi": NAN},
        {"emi": -1.0},
        None,
    ]
    applications = [
        (1, 80000, 500000, 48, 30000, 1000, loans),
        (2, 80000, 500000, 48, 10000, None, None),
        (3, 80000, 500000, 48, NAN, 26336.76, []),
        (4, 80000, 500000, 0, 0, 0, []),
    ]
    obligations_df = with_obligations(create_df(spark, FORMS_SCHEMA, applications))
    results = collect_by_key(
        with_foir(with_debt_analysis(obligations_df)), "application_id"
    )

    def get_column_values(name):
        return [results[application_id][name] for application_id in (1, 2, 3, 4)]

    assert get_column_values("skipped_entries") == [3, None, 0, 0]
    assert get_column_values("undeclared_emi") == [5000, None, None, 0]
    assert get_column_values("debt_to_income_ratio") == [0.4375, 0.125, 0, None]
    assert get_column_values("projected_dti") == [0.6083, 0.2958, 0.1708, None]
    assert get_column_values("assessment") == [
        "VERY_HIGH_DEBT",
        "LOW_DEBT",
        "LOW_DEBT",
        "INVALID",
    ]
    assert get_column_values("foir_status") == [
        "EXCEEDED",
        "INVALID",
        "WITHIN",
        "INVALID",
    ]
    lower_rate_results = collect_by_key(
        with_debt_analysis(obligations_df, LendingRules(annual_rate_pct=12)),
        "application_id",
    )
    assert lower_rate_results[1]["new_emi"] == 13166.92
