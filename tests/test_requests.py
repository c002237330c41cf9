"""Tests that request parsing matches a strict JSON parser. All bodies are synthetic, many deliberately malformed."""

import json
import math
import random
import re

import pytest

from riskloom.operators import requests
from riskloom.operators.codes import CodeLookup
from riskloom.sources.datasets import CREDIT_CASES
from riskloom.sources.tables import read_table
from tests.support import create_df, collect_by_key, records, table

NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
NON_FINITE = ("NaN", "Infinity", "-Infinity")
EDGE_CASE_VALUES = r"""
    null true false 0 -0 2 2.50 2e0 -3 1e999 121 12345678901234567890123 NaN Infinity -Infinity "NaN" "-Infinity" "2"
    "2.5e0" "02" "+2" "2." "2\n" "nan" "" "A11" "a11" "\u004111" "true" "null" 10.50 0.5 "A410"
    "/2" "\"/A11" "\\" "[2]" "a:1,b" [2] [] {}
    {"age_years":30} [NaN,"x"] 02 +2 .5 2. INF +Infinity -NaN nan 'A11' tru "\x" 1_0
""".split()
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "5",
    '"x"',
    "[]",
    "[{}]",
    "{}",
    " {\t}\n",
    "{}{}",
    "{},{}",
    "{} x",
    "{}]",
    "{,}",
]
EDGE_CASE_BODIES += [
    '{},{"_end":""}]',
    '{"_end":1}',
    '{"a":1,}',
    "{1:2}",
    '{"a" 1}',
    '{"a":"\t"}',
    '{"":1}',
    '{"a":1}//',
]
EDGE_CASE_BODIES += [
    '{}],"_values":[{}',
    '{"job":"A171\n,"age_years":18}',
    '{"job":[1,\n}',
]


class NumberLiteral(str):
    """The original text of a numeric literal in a request body."""


def parse(body):
    try:
        fields = json.loads(
            body,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=NumberLiteral,
        )
    except (TypeError, ValueError):
        return None
    return fields if isinstance(fields, dict) else None


def parse_number(value):
    return (
        float(value) if isinstance(value, str) and re.fullmatch(NUMBER, value) else None
    )


@pytest.fixture(scope="module")
def codes(spark, tiny_dir):
    return read_table(spark, tiny_dir, "category_codes")


@pytest.fixture(scope="module")
def bodies(codes):
    rng = random.Random(6)
    valid_fields = {row["feature"]: json.dumps(row["code"]) for row in records(codes)}
    valid_fields |= {
        name: str(low) for name, (low, _) in requests.ALLOWED_RANGES.items()
    }
    payloads = list(EDGE_CASE_BODIES)
    base = ",".join(f'"{name}":{value}' for name, value in valid_fields.items())
    nested = '[{"a":' * 1_000 + "1" + "}]" * 1_000
    long_name = "n" * 60_000
    extras = [
        f'"x":{value}'
        for value in (nested, nested[:-1], nested.replace("1", "1,"), "9" * 5_000)
    ] + [f'"job":{nested}']
    extras += [f'"{long_name}" : "]"', f'"1{long_name}":{{"{long_name}":2}}']
    extras += [f'"x":["{long_name}":2]', f'"_name":"{long_name}"']
    payloads += [f"{{{base},{extra}}}" for extra in extras] + [
        f'{{"x":"{long_name}"}},"y":{{}}',
        f'["{long_name}"]',
    ]
    for _ in range(3000):
        fields = rng.sample(list(valid_fields.items()), rng.choice([19, 20, 20, 20]))
        for _ in range(rng.randrange(3)):
            name = rng.choice(
                [*valid_fields, "Age_Years", "note", "_end", r"\u006aob", r"a\"b"]
            )
            fields.insert(
                rng.choice([0, len(fields), len(fields)]),
                (name, rng.choice(EDGE_CASE_VALUES)),
            )
        padding = rng.choice(["", " ", "\r\n\t", " " * 30])
        body = (
            "{"
            + ",".join(
                f'{padding}"{name}"{padding}:{padding}{value}{padding}'
                for name, value in fields
            )
            + "}"
        )
        if rng.random() < 0.2:
            offset = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", "", '"', "\\", "}", "]", ",", "1", "\n"])
            body = (
                body[:offset]
                + replacement
                + body[offset + rng.choice([0, 1, 1, 999]) :]
            )
        payloads.append(body)
    return payloads


@pytest.fixture(scope="module")
def sent(spark, bodies):
    return create_df(spark, "request_id long, payload string", list(enumerate(bodies)))


def test_validation_reports_all_errors(sent, bodies, codes):
    allowed_codes = {(row["feature"], row["code"]) for row in records(codes)}

    def get_expected_error(name, value):
        if value is None:
            return "missing"
        if name in CREDIT_CASES.categorical:
            return (
                None
                if type(value) is str and (name, value) in allowed_codes
                else "unknown_code"
            )
        if parse_number(value) is None:
            return "not_finite" if value in NON_FINITE else "not_numeric"
        low, high = requests.ALLOWED_RANGES[name]
        return None if low <= parse_number(value) <= high else "out_of_range"

    actual = collect_by_key(requests.validate(sent, CodeLookup(codes)), "request_id")
    for request_id, fields in enumerate(map(parse, bodies)):
        errors = {"payload": "malformed"}
        if fields is not None:
            errors = {
                name: get_expected_error(name, fields.get(name))
                for name in CREDIT_CASES.features
            }
        assert actual[request_id]["errors"] == sorted(
            f"{k}:{v}" for k, v in errors.items() if v
        ), repr(bodies[request_id])
    assert 500 < sum(not row["errors"] for row in actual.values()) < 2500


def test_projection_distinguishes_json_types(sent, bodies):
    def coerce_value(name, value):
        if name in CREDIT_CASES.categorical:
            return (
                value
                if type(value) is str
                or (type(value) is NumberLiteral and re.fullmatch("-?[0-9]+", value))
                else None
            )
        number = parse_number(value)
        return number if number is not None and math.isfinite(number) else None

    actual = collect_by_key(requests.project(sent), "request_id")
    for request_id, fields in enumerate(map(parse, bodies)):
        expected = {
            **dict.fromkeys(actual[request_id]),
            "request_id": request_id,
            "is_malformed": fields is None,
        }
        if fields is not None:
            expected |= {
                name: coerce_value(name, fields.get(name))
                for name in CREDIT_CASES.features
            }
            expected["absent_count"] = len(set(CREDIT_CASES.features) - set(fields))
            expected["extra_fields"] = sorted(set(fields) - set(CREDIT_CASES.features))
        assert actual[request_id] == expected, repr(bodies[request_id])


def test_single_non_numeric_value_makes_field_categorical(spark):
    bodies = [
        '{"age_years": "x", "age_years": 30, "tip": null}',
        '{"age_years": "NaN", "credit_amount": "n/a"}',
        "[1]",
    ]
    requests_df = create_df(
        spark, "request_id long, payload string", [*enumerate(bodies), (0, bodies[0])]
    )
    actual = {
        row.field_name: row[1:]
        for row in requests.review_field_types(requests_df).collect()
    }
    assert len(actual) == 21
    assert actual["age_years"] == (0, 2, 0, "numerical", "numerical", False)
    assert actual["credit_amount"] == (0, 0, 1, "categorical", "numerical", True)
    assert actual["tip"] == (1, 0, 0, "empty", "undeclared", True)
    assert actual["job"] == (0, 0, 0, "empty", "categorical", True)


@pytest.mark.parametrize("max_inlined", [0, 10])
def test_inlined_and_joined_code_lookups_return_same_labels(spark, max_inlined):
    lookup = CodeLookup(
        table(
            spark,
            "category_codes",
            [("J1", "job", "clerk"), ("H1", "housing", "tenant")],
        ),
        max_inlined,
    )
    df = create_df(
        spark,
        "id long, job string, purpose string",
        [(1, "J1", "J1"), (2, "H1", None), (3, "j1", None)],
    )
    actual = collect_by_key(lookup.with_labels(df, ["job", "purpose"], "id"), "id")
    assert [actual[row_id]["job_label"] for row_id in (1, 2, 3)] == [
        "clerk",
        None,
        None,
    ]
    assert {row["purpose_label"] for row in actual.values()} == {None}
