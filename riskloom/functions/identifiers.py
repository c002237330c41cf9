"""Validation and masking of personal identifiers (PII), and name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import WHITESPACE, is_full_match, trim_whitespace

# Patterns for a tax id (PAN) and a mobile number.
PAN_PATTERN = "[A-Z]{5}[0-9]{4}[A-Z]"
MOBILE_PATTERN = "[6-9][0-9]{9}"

MASK_CHAR = "X"
MASKED_PAN_LETTERS = 5
VISIBLE_DIGITS = 4
NATIONAL_ID_DIGITS = 12
MIN_IDENTIFIER_DIGITS = 10

CONSISTENT_NAME_MATCHES = ("equal", "contained", "shared_word")

# Cheap prefilter that lets most rows skip the patterns below.
_IDENTIFIER_PREFILTER = "[0-9]{4}(?:[A-Za-z]|[0-9]{6})"
_PAN_LETTERS_IN_TEXT = "(?<![A-Za-z0-9])[A-Za-z]{5}(?=[0-9]{4}[A-Za-z](?![A-Za-z0-9]))"
_NUMBER_IN_TEXT = f"[0-9]{{{MIN_IDENTIFIER_DIGITS},}}"
_NATIONAL_ID_IN_TEXT = f"(?<![0-9])[0-9]{{{NATIONAL_ID_DIGITS}}}(?![0-9])"
# Matches one digit that starts a long number or directly follows the previous match, excluding the last four digits.
_DIGIT_TO_MASK = rf"(?:(?<![0-9])(?=[0-9]{{{MIN_IDENTIFIER_DIGITS}}})|\G(?<=[0-9]))[0-9](?=[0-9]{{{VISIBLE_DIGITS}}})"


def is_valid_pan(pan: Column | str) -> Column:
    return is_full_match(trim_whitespace(pan), PAN_PATTERN)


def is_valid_mobile(number: Column | str) -> Column:
    return is_full_match(trim_whitespace(number), MOBILE_PATTERN)


def mask_pan(pan: Column | str) -> Column:
    """Mask the leading letters of a valid PAN. Invalid values are fully masked."""
    text = trim_whitespace(pan)
    return _mask_prefix(
        text, F.when(is_valid_pan(pan), MASKED_PAN_LETTERS).otherwise(F.length(text))
    )


def mask_number(number: Column | str) -> Column:
    """Mask all but the last four characters of a phone or account number, or all of them if it has four or fewer."""
    text = trim_whitespace(number)
    length = F.length(text)
    return _mask_prefix(
        text, F.when(length > VISIBLE_DIGITS, length - VISIBLE_DIGITS).otherwise(length)
    )


def redacted(text: Column) -> Column:
    """Mask PANs and long numbers in free text. Possible national ids are fully masked."""
    pans_masked = F.regexp_replace(
        text, _PAN_LETTERS_IN_TEXT, MASK_CHAR * MASKED_PAN_LETTERS
    )
    national_ids_masked = F.regexp_replace(
        pans_masked, _NATIONAL_ID_IN_TEXT, MASK_CHAR * NATIONAL_ID_DIGITS
    )
    masked = F.regexp_replace(national_ids_masked, _DIGIT_TO_MASK, MASK_CHAR)
    return F.when(text.rlike(_IDENTIFIER_PREFILTER), masked).otherwise(text)


def count_identifiers(text: Column) -> Column:
    """Count the identifiers that ``redacted`` masks."""
    count = F.regexp_count(text, F.lit(f"{_PAN_LETTERS_IN_TEXT}|{_NUMBER_IN_TEXT}"))
    return F.when(text.rlike(_IDENTIFIER_PREFILTER), count).otherwise(0)


def classify_name_match(left: Column, right: Column) -> Column:
    """Classify a pair of normalized, non-null names as empty, equal, contained, shared_word or different.

    Initials do not count as shared words.
    """
    word_pattern = F.lit(f"[^{WHITESPACE}]{{2,}}")
    has_shared_word = F.arrays_overlap(
        F.regexp_extract_all(left, word_pattern, 0),
        F.regexp_extract_all(right, word_pattern, 0),
    )
    return (
        F.when((left == "") | (right == ""), "empty")
        .when(left == right, "equal")
        .when(left.contains(right) | right.contains(left), "contained")
        .when(has_shared_word, "shared_word")
        .otherwise("different")
    )


def _mask_prefix(text: Column, prefix_length: Column) -> Column:
    return F.concat(
        F.repeat(F.lit(MASK_CHAR), prefix_length), F.substr(text, prefix_length + 1)
    )
