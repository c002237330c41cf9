"""Unicode-aware text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, including no-break spaces.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for name matching."""
    return F.lower(trim_whitespace(text))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``; false for null."""
    return F.coalesce(text.rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def has_word(text: Column, words: tuple[str, ...]) -> Column:
    """Check whether any of ``words`` occurs with no adjacent ASCII letters, ignoring case; false for null."""
    return F.coalesce(
        text.rlike(f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"), F.lit(False)
    )
