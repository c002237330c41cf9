"""Quality filtering by weak supervision, using only column expressions.

Each rule is a labelling function that checks one text metric and votes good, votes bad or abstains. No labels are
needed: each rule's accuracy on good and on bad texts is estimated from the agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). Texts are scored by their posterior probability of being good, so a
single unreliable bad vote does not reject a text. Fitting needs only the count of each vote pattern, of which there
are at most 3 ** num_rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import WORD, select_id_and_text, word_list
from riskloom.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEATED_PCT = 50

# Priors for the class balance and rule accuracies, and their weight as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.3
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class QualityRule:
    """Votes good if the SQL expression ``measure`` is within ``good``, and bad if it is outside ``tolerable``."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good=(3, 7),
        tolerable=(2.5, 10),
    ),
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), tolerable=(0, 0.1)
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.05),
        tolerable=(0, 0.3),
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.1),
        tolerable=(0, 0.4),
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=(0.8, 1),
        tolerable=(0.6, 1),
    ),
    QualityRule(
        "capitals",
        "try_divide(n_capitals, n_letters)",
        good=(0, 0.1),
        tolerable=(0, 0.5),
    ),
    QualityRule(
        "letters",
        "try_divide(n_letters, word_chars)",
        good=(0.9, 1),
        tolerable=(0.75, 1),
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    QualityRule(
        "sentences",
        "try_divide(n_sentence_marks, n_words)",
        good=(0.02, 0.25),
        tolerable=(0.005, 0.6),
    ),
    QualityRule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        good=(0, 0.02),
        tolerable=(0, 0.2),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and each rule's log-likelihood ratios for good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        prior, good_llrs, bad_llrs = self.log_odds()
        evidence = [
            F.when(votes[rule_idx] == GOOD, good_llr)
            .when(votes[rule_idx] == BAD, bad_llr)
            .otherwise(0.0)
            for rule_idx, (good_llr, bad_llr) in enumerate(
                zip(good_llrs.tolist(), bad_llrs.tolist())
            )
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each input row's metrics, ``votes``, ``quality`` (the posterior), ``base_failed`` and ``kept``.

    A text with under 50 words, or with over half of them repeated, fails the base check and is rejected regardless of
    its posterior. A null or empty text has no words, gets no votes and fails that check. Duplicate rows and null ids
    are scored and counted like any other row, and an empty table gives an empty result.
    """
    votes_df = materialize(compute_text_metrics(docs)).withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * word_count
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int, max_iter: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the number of texts with each vote pattern."""
    votes = np.array(sorted(pattern_counts)).reshape(len(pattern_counts), num_rules)
    counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(pattern_counts)], dtype=float
    )
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + _PRIOR_TEXTS * prior_rate) / (trials + _PRIOR_TEXTS)

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(num_rules, _PRIOR_ON_GOOD),
        np.full(num_rules, _PRIOR_ON_BAD),
    )
    posterior = np.full(len(counts), np.inf)
    for _ in range(max_iter):
        prior, good_llrs, bad_llrs = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + good_votes @ good_llrs + bad_votes @ bad_llrs))
        )
        if np.allclose(posterior, previous, rtol=0, atol=1e-9):
            break
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            float(estimate_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)),
            estimate_rate(
                good_counts @ good_votes,
                good_counts @ (good_votes + bad_votes),
                _PRIOR_ON_GOOD,
            ),
            estimate_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes + bad_votes),
                _PRIOR_ON_BAD,
            ),
        )
    return model


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules, in one pass over each full text and without a shuffle."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    tokens_df = select_id_and_text(docs).withColumns(
        {"words": word_list("text"), "lines": lines}
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": F.length(F.concat_ws("", "words"))
        - _count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_letterless_words": _count_matches(r"(?:^|\s)[^\p{L}\s]++(?!\S)"),
        "n_sentence_marks": _count_matches("[.!?。।]"),
        "n_punctuation_runs": _count_matches(r"\p{Punct}{2,}"),
    }
    trigrams_df = tokens_df.withColumn("windows", _sorted_trigrams(F.col("words")))
    return trigrams_df.select(
        "doc_id", *[count.cast("long").alias(name) for name, count in metrics.items()]
    )


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their start positions, sorted so duplicates are adjacent; null if there are none."""
    count = F.size(words) - 2
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.when(
        count > 0,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("start"))
        ),
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def equals_previous(trigram: Column, idx: Column) -> Column:
        prev = F.get(trigrams, idx - 1)
        return (
            (trigram.third == prev.third)
            & (trigram.second == prev.second)
            & (trigram.first == prev.first)
        )

    def get_word_positions(idx: Column) -> Column:
        return F.array(
            *[
                trigrams[idx - lag].start + offset
                for lag in range(2)
                for offset in range(3)
            ]
        )

    repeats = F.array_compact(
        F.transform(
            trigrams, lambda trigram, idx: F.when(equals_previous(trigram, idx), idx)
        )
    )
    return F.coalesce(
        F.array_size(
            F.array_distinct(F.flatten(F.transform(repeats, get_word_positions)))
        ),
        F.lit(0),
    )
