"""Example-based tests for row-level column expressions. All names and identifiers are synthetic."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions import dates, finance, identifiers, numbers, policy, text
from tests.support import INF, NAN, at, create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over columns ``a`` and ``b`` against (input, expected) pairs."""

    def assert_expression_results(schema, expression, cases):
        inputs = [value if isinstance(value, tuple) else (value,) for value, _ in cases]
        actual = (
            create_df(spark, schema, inputs)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert actual == [expected for _, expected in cases]

    return assert_expression_results


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)) / 10**digits, value
    )


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t a  b\n\N{IDEOGRAPHIC SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        "a string",
        text.trim_whitespace("a"),
        [(padded, "a  b"), (" ", ""), (zero_width, zero_width), (None, None)],
    )


def test_has_word_matches_whole_ascii_words(check):
    cases = [
        ("emi/12", True),
        ("12Loan_x", True),
        ("PREMIUM", False),
        ("LOANS", False),
        ("éEMI", True),
        (None, False),
    ]
    check("a string", text.has_word(F.col("a"), ("EMI", "LOAN")), cases)


def test_validates_pan_format(check):
    valid = ["ABCDE1234F", " ABCDE1234F\n"]
    invalid = [
        "ABCDE12345",
        "abcde1234f",
        "ABCD01234X",
        "ABCDE१२३४F",
        "ABCDE1234F\nx",
        "",
        None,
    ]
    check(
        "a string",
        identifiers.is_valid_pan("a"),
        [(pan, pan in valid) for pan in valid + invalid],
    )


def test_validates_mobile_format(check):
    cases = [
        ("9876543210", True),
        ("\t6000000000 ", True),
        ("1234567890", False),
        ("98765", False),
        (None, False),
    ]
    check("a string", identifiers.is_valid_mobile("a"), cases)


def test_masks_identifiers(check):
    pan_cases = [(" ABCDE1234F", "XXXXX1234F"), ("abc", "XXX"), ("", ""), (None, None)]
    check("a string", identifiers.mask_pan("a"), pan_cases)
    emojis = "\N{GRINNING FACE}" * 5
    cases = [
        ("9876543210", "XXXXXX3210"),
        ("12345", "X2345"),
        ("1234", "XXXX"),
        (emojis, "X" + emojis[1:]),
    ]
    check("a string", identifiers.mask_number("a"), cases)


def test_redaction_preserves_length_and_surrounding_text(check):
    cases = [
        ("to abcde1234f, ABCDE1234F.", "to XXXXX1234f, XXXXX1234F.", 2),
        ("ZABCDE1234F ABCDE1234F1", "ZABCDE1234F ABCDE1234F1", 0),
        ("123456789 1234567890", "123456789 XXXXXX7890", 1),
        ("id123456789012/1234567890123x", "idXXXXXXXXXXXX/XXXXXXXXX0123x", 2),
        ("7" * 50_000, "X" * 49_996 + "7777", 1),
        (None, None, 0),
    ]
    check(
        "a string",
        identifiers.redacted(F.col("a")),
        [(raw, masked) for raw, masked, _ in cases],
    )
    check(
        "a string",
        identifiers.count_identifiers(F.col("a")),
        [(raw, count) for raw, _, count in cases],
    )


def test_name_matching_is_symmetric(check):
    expected_matches = {
        " MIRA TALWAR ": "equal",
        "Mira": "contained",
        "M. Talwar": "shared_word",
        "talwar\N{NO-BREAK SPACE}m": "shared_word",
        "Dev Rao": "different",
        " ": "empty",
    }
    name = "Mira Talwar"
    cases = [
        (pair, match_type)
        for other, match_type in expected_matches.items()
        for pair in ((name, other), (other, name))
    ]
    match_type = identifiers.classify_name_match(
        text.normalize_text("a"), text.normalize_text("b")
    )
    check(
        "a string, b string", match_type, [*cases, (("K Talwar", "K Rao"), "different")]
    )


def test_age_increments_on_birthday(check):
    cases = [
        (("1995-03-15", date(2026, 3, 14)), 30),
        (("1995-03-15", date(2026, 3, 15)), 31),
        (("1995-3-5", date(2026, 3, 14)), 31),
        (("2000-02-29", date(2025, 2, 28)), 24),
        (("2000-02-29", date(2025, 3, 1)), 25),
        (("2030-06-01", date(2025, 1, 1)), -6),
        (("0001-01-01", date(2025, 1, 1)), 2024),
    ]
    invalid = [
        "1995-02-30",
        "15-03-1995",
        "0000-01-01",
        " 1995-03-15",
        "1995-03-15\n",
        "1995-03",
        "",
    ]
    age = dates.age_on(dates.parse_birth_date(F.col("a")), F.col("b"))
    check(
        "a string, b date",
        age,
        cases + [((raw_dob, date(2025, 1, 1)), None) for raw_dob in invalid],
    )


def test_utc_month_ignores_session_time_zone(check, as_on_a_cluster):
    cases = [
        (at(0), date(2025, 1, 1)),
        (at(-0.000001), date(2024, 12, 1)),
        (at(-0.5, -20_089), date(1969, 12, 1)),
    ]
    check("a timestamp", dates.utc_month("a"), cases)


def test_ratios_round_exact_decimal_halves_away_from_zero(check):
    rng = random.Random(1)
    pairs = []
    for _ in range(1500):
        denominator = Fraction(rng.randrange(1, 5000) * 200)
        tie_numerator = (
            Fraction(2 * rng.randrange(-20_000, 20_000) + 1, 20_000) * denominator
        )
        pairs.append(
            (tie_numerator + Fraction(rng.choice((-1, 0, 0, 1)), 100), denominator)
        )
    cases = [
        ((float(num), float(denom)), round_half_away_from_zero(num / denom, 4))
        for num, denom in pairs
    ]
    check("a double, b double", numbers.rounded_ratio(F.col("a"), F.col("b"), 4), cases)


def test_ratios_and_sums_handle_extreme_values(check):
    cases = [
        ((1e300, 1e-300), INF),
        ((1e20, 4.0), 2.5e19),
        ((1e-20, 3e-20), 0.3333),
        ((1.0, 0.0), None),
    ]
    cases += [
        ((1e14, 1e-10), 1e14 / 1e-10),
        ((None, 1.0), None),
        ((1.0, INF), 0.0),
        ((5e307, 1e308), 0.5),
    ]
    check("a double, b double", numbers.rounded_ratio(F.col("a"), F.col("b"), 4), cases)
    sum_cases = [
        ((0.1, 0.2), 0.3),
        ((1e300, 1.0), 1e300),
        ((1e308, -1e308), 0.0),
        ((None, 1.0), None),
    ]
    check("a double, b double", numbers.exact_sum(F.col("a"), F.col("b")), sum_cases)


def test_monthly_payment(check):
    cases = [
        ((500_000.0, 48), 13663.24),
        ((3.0, 1), 3.04),
        ((1200.0, 2_000_000_000), 14.0),
    ]
    invalid = [
        ((0.0, 12), None),
        ((NAN, 12), None),
        ((1000.0, 0), None),
        ((1000.0, None), None),
    ]
    check(
        "a double, b int",
        finance.monthly_payment(F.col("a"), F.col("b"), 14),
        cases + invalid,
    )
    check(
        "a double, b int",
        finance.monthly_payment(F.col("a"), F.col("b"), 12),
        [((500_000.0, 48), 13166.92)],
    )


def test_debt_ratios(check):
    schema = "a double, b double"
    a = F.col("a")
    b = F.col("b")
    invalid = [
        ((-1.0, 100.0), None),
        ((1.0, 0.0), None),
        ((1.0, NAN), None),
        ((INF, 100.0), None),
    ]
    check(
        schema,
        finance.debt_to_income(a, b),
        [((35_000.0, 80_000.0), 0.4375), ((0.0, 5.0), 0.0), *invalid],
    )
    loan_cases = [
        ((500_000.0, 80_000.0), 0.5208),
        ((2_000_000.0, 40_000.0), 4.1667),
        ((0.0, 5.0), None),
    ]
    check(schema, finance.loan_to_income(a, b), loan_cases + invalid)
    diff_cases = [
        ((80_000.0, 78_500.0), 1.88),
        ((80_000.0, 40_000.0), 50.0),
        ((1000.0, 999.95), 0.01),
        ((0.0, 5.0), None),
    ]
    check(schema, finance.income_diff_pct(a, b), diff_cases)


def test_band_boundaries(check):
    rules, a = finance.STANDARD_RULES, F.col("a")
    review = "MANUAL_REVIEW"
    check(
        "a double",
        rules.income_status(a),
        [(10.0, "PASS"), (10.01, review), (30.0, review), (30.01, "FAIL")],
    )
    debt_cases = [
        (0.2999, "LOW_DEBT"),
        (0.3, "MODERATE_DEBT"),
        (0.5, "HIGH_DEBT"),
        (0.6, "VERY_HIGH_DEBT"),
    ]
    check("a double", rules.debt_assessment(a), [*debt_cases, (None, "INVALID")])
    check(
        "a double",
        rules.foir_status(a),
        [(0.5, "WITHIN"), (0.6, "BORDERLINE"), (0.6001, "EXCEEDED")],
    )
    score_cases = [
        (299, "No Score"),
        (300, "Poor"),
        (600, "Fair"),
        (699, "Good"),
        (700, "Very Good"),
        (900, "Excellent"),
    ]
    check(
        "a int",
        finance.bureau_score_band(a),
        [*score_cases, (999, "No Score"), (None, "No Score")],
    )


def test_risk_policy_boundaries(check):
    a = F.col("a")
    tier_cases = [
        (0.0, "LOW"),
        (0.19, "LOW"),
        (0.2, "MEDIUM"),
        (0.44, "MEDIUM"),
        (0.45, "HIGH"),
        (1.0, "HIGH"),
    ]
    check(
        "a double",
        policy.STANDARD_POLICY.tier(a),
        tier_cases + [(pd, None) for pd in (NAN, INF, -0.1, 35.0, None)],
    )
    check(
        "a double",
        policy.INCLUSIVE_POLICY.decision(a),
        [(0.2, "APPROVE"), (0.45, "MANUAL REVIEW"), (0.5, "REJECT")],
    )
    error_cases = [
        (0.5, None),
        (None, "missing"),
        (NAN, "not_finite"),
        (-INF, "not_finite"),
        (1.01, "out_of_range"),
    ]
    check("a double", policy.pd_error(a), error_cases)


def test_risk_score_rounds_half_up(check):
    ties = [Fraction(2 * step + 1, 2_000_000) for step in range(0, 1_000_000, 997)]
    cases = [(float(pd), round_half_away_from_zero((1 - pd) * 100, 4)) for pd in ties]
    check(
        "a double",
        policy.risk_score(F.col("a")),
        [*cases, (0.0, 100.0), (1.0, 0.0), (1e-300, 100.0), (50.0, None)],
    )


@pytest.mark.parametrize("cutoffs", [(0.5, 0.4), (-0.1, 0.4), (0.2, 45), (NAN, 0.4)])
def test_rejects_unordered_or_out_of_range_cutoffs(cutoffs):
    with pytest.raises(InputError):
        policy.RiskPolicy(*cutoffs)
