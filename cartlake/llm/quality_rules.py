"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Each text is tokenized once and its metrics are computed per row, without shuffles or UDFs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    concat_ws,
    get,
    inline,
    least,
    lit,
    lower,
    ltrim,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.columns import WORD_PATTERN, let, text_or_empty, zip_with_next, words

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it on for was with as be this by at are from have not or an you we
    der die und in den von zu das mit sich des für auf im nicht ist dem eine ein als auch es
    de la le et les des en un du que une est pour qui dans au par sur pas avec ou il
    de la que el en y los se del por las un con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class Rule:
    """A document passes if the metric ``measure``, divided by the metric ``per`` if given, is within the bounds.

    Bounds are inclusive and compared with integer arithmetic to avoid rounding errors. A ratio of 0/0 passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return whether the ``metrics`` struct violates the rule."""

        def scaled_difference(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            total = metrics[self.per] if self.per else 1
            return metrics[self.measure] * ratio.denominator - ratio.numerator * total

        too_low = (
            lit(False)
            if self.at_least is None
            else scaled_difference(self.at_least) < 0
        )
        return (
            too_low
            if self.at_most is None
            else too_low | (scaled_difference(self.at_most) > 0)
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("doubled_words", "n_doubled_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, violated rule names (``broken_rules``) and ``kept`` (no violations).

    ====================  ===========================================================================
    ``n_words``           words
    ``word_chars``        code points in words
    ``n_symbols``         characters in ``#*$%&|<>``
    ``n_stop_words``      words that are in ``stop_words`` after lowercasing
    ``n_doubled_words``   words equal to the next word
    ``n_repeat_words``    words in 8-word windows that occur at least twice, compared by 64-bit hash
    ``n_lines``           non-blank lines (containing a word), split on line feeds
    ``n_dup_lines``       non-blank lines that duplicate an earlier line
    ``n_bullet_lines``    non-blank lines that start with a bullet
    ``n_ellipsis_lines``  non-blank lines that end in an ellipsis
    ====================  ===========================================================================

    Null text is treated as empty, with all metrics 0. Long texts are not truncated. Rows are evaluated
    independently, so null ids and duplicate rows are preserved, and empty input produces empty output.
    Other columns are ignored.
    """
    return docs.select(
        "doc_id", inline(array(_build_assessment(rules, stop_words)))
    ).select(
        "doc_id",
        "measures.*",
        "broken_rules",
        (size("broken_rules") == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return docs.filter(size(_build_assessment(rules, stop_words)["broken_rules"]) == 0)


def _build_assessment(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def evaluate_rules(metrics: Column) -> Column:
        violations = array(
            *[when(rule.broken(metrics), rule.name) for rule in rules]
        ).cast("array<string>")
        return struct(
            metrics.alias("measures"), array_compact(violations).alias("broken_rules")
        )

    text = text_or_empty()
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_metrics = let(
        words(text),
        lambda tokens: let(
            non_blank_lines,
            lambda lines: _compute_metrics(text, tokens, lines, stop_words),
        ),
    )
    return let(text_metrics, evaluate_rules)


def _compute_metrics(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    metrics = {
        "n_words": size(tokens),
        "word_chars": F.length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(
            F.filter(tokens, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_doubled_words": size(
            F.filter(tokens, lambda word, index: word == get(tokens, index + 1))
        ),
        "n_repeat_words": when(
            size(tokens) > REPEAT_WINDOW, let(_windows(tokens), _count_repeated_words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = btrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _windows(tokens: Column) -> Column:
    starts = sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: xxhash64(F.slice(tokens, start, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words covered by duplicate windows, counting overlaps once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(ordered, index - 1)["window"], get(ordered, index + 1)["window"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = zip_with_next(
            starts,
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
