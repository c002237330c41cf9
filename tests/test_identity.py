"""Tests for identity verification and one-time passwords (OTPs). All names and codes are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from riskloom.operators.identity import (
    with_identity_verdict,
    with_kyc,
    with_mobile_verification,
    with_pan_verification,
)
from riskloom.operators.otp import resolve_attempts
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import at, create_df, collect_by_key, settings, table

FINDINGS_SCHEMA = (
    "application_id long, pan_verified boolean, kyc_verified boolean, mobile_verified boolean, full_name string, "
    "date_of_birth string, registered_name string, name_from_kyc string, bank_account_name string, "
    "registered_dob string, dob_from_kyc string"
)
CLEAN_FINDINGS = {
    "pan_verified": True,
    "kyc_verified": True,
    "mobile_verified": True,
    "full_name": "Mira Talwar",
    "date_of_birth": "1991-04-02",
    "registered_name": "M. Talwar",
    "name_from_kyc": "Mira Talwar",
    "bank_account_name": "MIRA K TALWAR",
    "registered_dob": "1991-04-02",
    "dob_from_kyc": " 1991-04-02",
}


def verdicts(spark, overrides):
    rows = [
        {**CLEAN_FINDINGS, **override, "application_id": application_id}
        for application_id, override in enumerate(overrides)
    ]
    results = collect_by_key(
        with_identity_verdict(create_df(spark, FINDINGS_SCHEMA, rows)), "application_id"
    )
    return [results[application_id] for application_id in range(len(rows))]


def test_identity_status_for_all_pan_kyc_and_mobile_combinations(spark):
    combinations = list(itertools.product([True, False, None], repeat=3))
    overrides = [
        dict(zip(("pan_verified", "kyc_verified", "mobile_verified"), flags))
        for flags in combinations
    ]
    for (pan, kyc, mobile), verdict in zip(combinations, verdicts(spark, overrides)):
        issue_count = 3 - [pan, kyc, mobile].count(True)
        should_fail = pan is False or kyc is False or issue_count == 3
        assert verdict["identity_status"] == (
            "FAIL" if should_fail else "MANUAL_REVIEW" if issue_count else "PASS"
        )
        assert verdict["issue_count"] == issue_count
        assert len(verdict["checks_performed"]) == 8


def test_name_and_dob_checks_run_only_when_source_value_is_present(spark):
    missing, blank, mismatched = verdicts(
        spark,
        [
            {"registered_name": None, "name_from_kyc": "", "dob_from_kyc": None},
            {"bank_account_name": " "},
            {"registered_name": "Dev Rao", "date_of_birth": None},
        ],
    )
    assert missing["checks_performed"] == [
        "PAN",
        "KYC",
        "MOBILE",
        "NAME_BANK",
        "DOB_PAN",
    ]
    assert (missing["route"], missing["issues"]) == ("SCORING", [])
    assert (blank["route"], blank["issues"]) == ("REVIEW", ["NAME_BANK_MISMATCH"])
    assert (mismatched["route"], mismatched["issues"]) == (
        "HALTED",
        ["NAME_PAN_MISMATCH", "DOB_PAN_MISMATCH", "DOB_KYC_MISMATCH"],
    )
    assert (
        "Rao" not in mismatched["identity_remarks"]
        and "1991" not in mismatched["identity_remarks"]
    )


def test_uses_latest_kyc_response_regardless_of_status(spark):
    responses = [
        ("a", 1, 0, "VERIFIED"),
        ("b", 1, 5, "VERIFIED"),
        ("c", 1, 5, "verified"),
        ("d", 2, 0, None),
    ]
    checks = [
        {
            "kyc_reference_id": ref,
            "application_id": application_id,
            "verification_timestamp": at(seconds),
            "kyc_status": status,
        }
        for ref, application_id, seconds, status in responses
    ]
    applications_df = create_df(spark, "application_id long", [(1,), (2,), (3,)])
    results = collect_by_key(
        with_kyc(applications_df, table(spark, "kyc_checks", checks)), "application_id"
    )
    assert [
        (results[n]["kyc_reference_id"], results[n]["kyc_verified"]) for n in (1, 2, 3)
    ] == [
        ("c", False),
        ("d", None),
        (None, None),
    ]


def test_otp_attempts_match_sequential_replay(spark, as_on_a_cluster):
    rng = random.Random(5)
    sessions = [
        (session_id, 1, "9000000000", "012345", at(0), at(20))
        for session_id in range(40)
    ]
    codes = ["012345", " 012345\t", "12345", "999999", "", None]
    attempts = [
        (
            attempt_id,
            rng.choice([0, rng.randrange(45)]),
            at(rng.randrange(25)),
            at(99),
            rng.choice(codes),
        )
        for attempt_id in range(500)
    ]
    expected = {}
    remaining = dict.fromkeys(range(40), 3)
    for attempt_id, session_id, attempted_at, _, code in sorted(
        attempts, key=lambda attempt: (attempt[2], attempt[0])
    ):
        if session_id not in remaining:
            status = "NO_SESSION"
        elif attempted_at > at(20):
            status = "EXPIRED"
        elif not remaining[session_id]:
            status = "MAX_ATTEMPTS"
        else:
            status = "VERIFIED" if code in codes[:2] else "FAILED"
            remaining[session_id] -= status == "FAILED"
        expected[attempt_id] = (status, remaining.get(session_id))

    attempts_df = table(spark, "otp_attempts", attempts + attempts[:100])
    resolved_df = resolve_attempts(attempts_df, table(spark, "otp_sessions", sessions))
    assert {
        n: (row["status"], row["attempts_remaining"])
        for n, row in collect_by_key(resolved_df, "attempt_id").items()
    } == expected
    assert not {"otp_code", "submitted_otp"} & set(resolved_df.columns)


def test_identity_verdict_handles_missing_pans_and_names(spark):
    pan = "ABCDE1234F"
    applications = [
        (1, pan, "Mira Talwar", "Dev Rao"),
        (2, pan, None, ""),
        (3, None, "Mira", None),
        (None, "", "Mira", " "),
    ]
    rows = [
        {
            **CLEAN_FINDINGS,
            "application_id": application_id,
            "pan_number": pan_number,
            "full_name": name,
            "bank_account_name": account_name,
        }
        for application_id, pan_number, name, account_name in applications
    ]
    applications_df = create_df(
        spark, f"{FINDINGS_SCHEMA}, pan_number string", rows
    ).drop("registered_name", "registered_dob")
    verified_df = with_pan_verification(
        applications_df,
        table(spark, "pan_registry", [(pan, "MIRA TALWAR", "1991-04-02")]),
    )
    results = collect_by_key(with_identity_verdict(verified_df), "application_id")
    assert {
        application_id: (len(row["checks_performed"]), row["issues"])
        for application_id, row in results.items()
    } == {
        1: (8, ["NAME_BANK_MISMATCH"]),
        2: (7, ["PAN_FAILED", "NAME_PAN_MISMATCH", "NAME_KYC_MISMATCH"]),
        3: (5, ["PAN_PENDING"]),
        None: (6, ["PAN_FAILED", "NAME_BANK_MISMATCH"]),
    }


@pytest.mark.parametrize("hot_key_rows", [2, 1_000])
def test_mobile_verification_handles_nulls_and_duplicate_ids(
    spark, as_on_a_cluster, hot_key_rows
):
    mobile, other_mobile = "9000000000", "9000000001"
    applications = [
        (1, f" {mobile}"),
        (2, mobile),
        (3, None),
        (4, mobile),
        (4, mobile),
        (5, mobile),
        (None, mobile),
    ]
    sessions = [
        (1, 1, mobile),
        (2, 1, f"{mobile}\t"),
        (3, 1, other_mobile),
        (4, 2, other_mobile),
        (5, 3, None),
        (6, 4, mobile),
        (6, 4, mobile),
    ]
    sessions += [(None, 5, mobile), (7, None, mobile)]
    attempts = [(1, 1, None), (2, 1, "1"), (2, 1, "012345"), (3, 6, "1")]
    attempts += [(4, session, "012345") for session in (3, 4, 5, 7, None)]
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        verified_df = with_mobile_verification(
            create_df(spark, "application_id long, mobile_number string", applications),
            table(
                spark,
                "otp_sessions",
                [(*session, "012345", at(0), at(20)) for session in sessions],
            ),
            table(
                spark,
                "otp_attempts",
                [(n, session, at(n), at(99), code) for n, session, code in attempts]
                * 2,
            ),
        )
    results = verified_df.select(
        "application_id", "session_count", "attempt_count", "mobile_verified"
    ).collect()
    assert Counter(map(tuple, results)) == {
        (1, 2, 3, True): 1,
        (2, 0, 0, None): 1,
        (3, 0, 0, False): 1,
        (4, 2, 4, False): 2,
        (5, 1, 0, None): 1,
        (None, 0, 0, None): 1,
    }


def test_otp_sessions_are_partitioned_by_application_and_mobile_number(
    spark, as_on_a_cluster, capsys
):
    sessions_df = table(
        spark,
        "otp_sessions",
        [(n, 1, f"90000000{n:02}", "012345", at(0), at(20)) for n in range(50)],
    )
    applications_df = create_df(
        spark, "application_id long, mobile_number string", [(1, "9000000007")]
    )
    verified_df = with_mobile_verification(
        applications_df, sessions_df, table(spark, "otp_attempts", [])
    )
    verified_df.explain()
    assert re.search(
        r"hashpartitioning\(application_id#\w+, dialled#", capsys.readouterr().out
    )
    assert [row.session_count for row in verified_df.collect()] == [1]
