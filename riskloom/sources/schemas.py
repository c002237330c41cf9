"""Schemas of the lender's source tables: ordered column names and data types."""

from __future__ import annotations

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "applications": {
        "application_id": "bigint",
        "revision": "int",
        "applicant_id": "bigint",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
        "full_name": "string",
        "date_of_birth": "string",
        "stated_age": "int",
        "gender": "string",
        "city": "string",
        "pan_number": "string",
        "mobile_number": "string",
        "account_id": "bigint",
        "account_number": "string",
        "bank_account_name": "string",
        "loan_amount_requested": "double",
        "loan_purpose": "string",
        "loan_tenure_months": "int",
        "employment_type": "string",
        "employer_name": "string",
        "employment_length_years": "double",
        "monthly_income_declared": "double",
        "existing_emi_monthly": "double",
        "existing_loan_count": "int",
        "monthly_expenses": "double",
        "defaulted": "int",
    },
    "pan_registry": {
        "pan_number": "string",
        "registered_name": "string",
        "registered_dob": "string",
    },
    "kyc_checks": {
        "kyc_reference_id": "string",
        "application_id": "bigint",
        "verification_timestamp": "timestamp",
        "kyc_status": "string",
        "name_from_kyc": "string",
        "dob_from_kyc": "string",
        "address_verified": "boolean",
        "address_from_kyc": "string",
        "gender_from_kyc": "string",
    },
    "otp_sessions": {
        "session_id": "bigint",
        "application_id": "bigint",
        "mobile_number": "string",
        "otp_code": "string",
        "generated_at": "timestamp",
        "expires_at": "timestamp",
    },
    "otp_attempts": {
        "attempt_id": "bigint",
        "session_id": "bigint",
        "attempted_at": "timestamp",
        "received_at": "timestamp",
        "submitted_otp": "string",
    },
    "bank_transactions": {
        "txn_id": "bigint",
        "account_id": "bigint",
        "posted_at": "timestamp",
        "received_at": "timestamp",
        "txn_type": "string",
        "amount": "decimal(14,2)",
        "description": "string",
    },
    "bureau_reports": {
        "report_id": "bigint",
        "applicant_id": "bigint",
        "pulled_at": "timestamp",
        "credit_score": "int",
        "active_loans": "int",
        "credit_cards": "int",
        "credit_utilization_ratio": "double",
        "late_payment_count": "int",
        "previous_defaults": "int",
        "credit_history_length_months": "int",
        "recent_credit_enquiries": "int",
        "open_loans": "array<struct<loan_type:string,emi:double>>",
    },
    "loan_history": {
        "record_id": "bigint",
        "applicant_id": "bigint",
        "age": "bigint",
        "employment_type": "string",
        "monthly_income": "bigint",
        "loan_amount": "bigint",
        "loan_term_months": "bigint",
        "existing_emi": "bigint",
        "credit_score": "bigint",
        "credit_utilization_pct": "bigint",
        "late_payment_count": "bigint",
        "previous_defaults": "bigint",
        "employment_years": "bigint",
        "average_bank_balance": "bigint",
        "monthly_expenses": "bigint",
        "debt_to_income_ratio": "double",
        "defaulted": "int",
    },
    "credit_cases": {
        "case_id": "bigint",
        "status_existing_checking_account": "string",
        "duration_in_months": "bigint",
        "credit_history": "string",
        "purpose": "string",
        "credit_amount": "bigint",
        "savings_account_bonds": "string",
        "present_employment_since": "string",
        "installment_rate_pct_disposable_income": "bigint",
        "personal_status_sex": "string",
        "other_debtors_guarantors": "string",
        "present_residence_since": "bigint",
        "property": "string",
        "age_years": "bigint",
        "other_installment_plans": "string",
        "housing": "string",
        "existing_credits_count": "bigint",
        "job": "string",
        "people_liable_maintenance": "bigint",
        "telephone": "string",
        "foreign_worker": "string",
        "defaulted": "int",
    },
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        "channel": "string",
        "payload": "string",
    },
    "loan_scores": {
        "loan_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp",
        "received_at": "timestamp",
        "estimated_pd": "double",
        "defaulted": "int",
        "exposure": "double",
        "loss_given_default": "double",
        "personal_status_sex": "string",
    },
    "category_codes": {
        "code": "string",
        "feature": "string",
        "code_label": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
