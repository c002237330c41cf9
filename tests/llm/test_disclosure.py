"""Tests for PII detection and quasi-identifier redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time

import pandas as pd
import pytest

from riskloom.llm.disclosure import DisclosurePolicy, sanitise, sanitise_documents
from riskloom.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from riskloom.llm.queries import personal_data_spans
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, settings


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(extract_digits(value)[-1::-2])
        + sum(sum(extract_digits(str(2 * d))) for d in extract_digits(value)[-2::-2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


def test_find_identifiers_matches_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a_@@...+- ()é\n0",
        "b.c",
        "12",
        "255.",
        "256",
        "0007.",
        "+1",
        "4111 1111",
        "5550",
        "1.2.3",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        spans = find_identifiers(text)
        assert spans == reference_spans(text), text
        assert not spans or re.search(PREFILTER_PATTERN, text)
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == set(IDENTIFIER_KINDS)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", "1 ", "@a.b"])
def test_find_identifiers_runs_in_linear_time_on_adversarial_input(unit):
    start_time = time.process_time()
    find_identifiers(f"+{unit * 200_000}.1.1.1@")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("plans", [{}, NO_BROADCAST_SETTINGS])
def test_redacts_terms_by_disclosure_risk(spark, plans):
    addresses = ["q@b.test", "Q@B.test"] * 2
    texts = [
        f"é 😀 Ask the baker Quillon of Mudbury at {address} once{n}"
        for n, address in enumerate(addresses)
    ]
    texts += [
        "Mudbury has the fair",
        *["the baker"] * 8,
        *["Ask the cook of the inn at noon é 😀"] * 87,
    ]
    assert (
        0.9 < 1 - math.log(5 / 4) / math.log(100 / 4) < 1
        and 1 - math.log(12 / 4) / math.log(100 / 4) < 0.9
    )
    with settings(spark, plans):
        actual = collect_by_key(sanitise(documents(spark, texts)), "doc_id")
    assert (
        actual[1]["text"] == "é 😀 Ask the baker [REMOVED] of [NAME] at [EMAIL] once1"
    )
    assert actual[1]["n_chars"] == len(actual[1]["text"])
    redactions = [
        (span["kind"], texts[1][span["start"] : span["end"]])
        for span in actual[1]["spans"]
    ]
    assert redactions == [
        ("removed", "Quillon"),
        ("generalised", "Mudbury"),
        ("email", "Q@B.test"),
    ]
    assert all(
        actual[n]["text"] == texts[n] and not actual[n]["spans"]
        for n in range(4, len(texts))
    )


def test_protects_identifiers_that_appear_in_only_one_document(spark):
    filler = "the cook " * 20
    expected_texts = {
        "é Ask Quillon at quillon@b.test": "é Ask [REMOVED] at [EMAIL]",
        "Ask Varnish at +1 555 010 0199": "Ask [REMOVED] at [PHONE]",
        "Ask tolliver at 10.0.0.7": "Ask [WORD] at [IP]",
        f"Brindle {filler} at brindle@b.test": f"[REMOVED] {filler} at [EMAIL]",
        f"k@b.test {'the ' * 8}Ormsby": f"[EMAIL] {'the ' * 8}[NAME]",
        f"Zeugma {filler} at m@b.test": f"Zeugma {filler} at [EMAIL]",
        "Ask Pellam at twice@b.test": "Ask [NAME] at [EMAIL]",
        "Ask at twice@b.test": "Ask at [EMAIL]",
    }
    background_texts = ["é Ask the cook at noon"] * 2_500
    actual = collect_by_key(
        sanitise(documents(spark, [*expected_texts, *background_texts])), "doc_id"
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        *expected_texts.values(),
        *background_texts,
    ]


def test_handles_edge_case_rows_overlapping_identifiers_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "call +4222 2222 22222.",
        "10.0.0.1@b.test",
        "10.0.0.1@b.test",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 50, 50])
    )
    redacted = dict(zip(texts[-3:], ["call [PHONE].", "[EMAIL]", "[EMAIL]"]))
    expected = [
        (
            row | {"text": redacted[row["text"]], "n_chars": len(redacted[row["text"]])}
            if row["text"] in redacted
            else row
        )
        for row in records(docs_df)
    ]
    assert sorted(records(sanitise_documents(docs_df)), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_entity_in_every_document_and_empty_input(spark):
    result_df = sanitise(
        documents(spark, ["write to a@b.test"] * 3),
        DisclosurePolicy(generalise_from=0.1),
    )
    assert {row["text"] for row in records(result_df)} == {"write to [EMAIL]"}
    assert sanitise(documents(spark, [])).isEmpty()


def test_personal_data_spans_matches_reference_on_sample_data(spark, small_dir):
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    actual = collect_by_key(personal_data_spans(spark, small_dir), "doc_id")
    assert len(actual) == len(docs_pdf)
    for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text):
        row, expected_spans = actual[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in IDENTIFIER_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(IDENTIFIER_KINDS)
        ] == expected_spans
        assert expected_spans or not row["spans"]
