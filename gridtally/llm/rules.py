"""Heuristic quality filters, evaluated in order and short-circuited at the first failed rule.

Rule order affects the cost but not the result. For independent rules, the cheapest order is by
descending rejection rate per unit of cost, and both are measured on a sample. All rules are Spark
SQL expressions. Most thresholds come from Rae et al., "Scaling Language Models" (2021), and all are
language-independent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.columns import WORD_PATTERN, let, text_or_empty, word_count


class Rule(NamedTuple):
    """A named predicate that is true if a text should be rejected. Its input is never null."""

    name: str
    rejects: Callable[[Column], Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and mean evaluation time per text, measured on a sample."""

    rule: Rule
    rejected: float
    nanoseconds: float


def word_characters(text: Column) -> Column:
    """Count the code points in the text, excluding ASCII whitespace."""
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Count markup and decorative symbols."""
    return _count_matches(text, "[#*$%&|<>]")


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(_non_blank_lines(text), _count_duplicates).cast("long")


def repeated_words(text: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by a word n-gram that occurs more than once in the text."""

    def build_sorted_ngrams(words: Column) -> Column:
        # Put each n-gram's position last, so that sorting makes identical n-grams adjacent.
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - ngram_size + 1, F.lit(0))
        )
        return F.sort_array(
            F.transform(
                first_words,
                lambda _, i: F.concat_ws(
                    " ", *(words[i + offset] for offset in range(ngram_size)), i
                ),
            )
        )

    def count_covered_words(ngrams: Column) -> Column:
        duplicates = let(
            F.transform(
                ngrams, lambda ngram: F.substring_index(ngram, " ", ngram_size)
            ),
            lambda keys: F.filter(
                ngrams,
                lambda _, i: (keys[i] == F.get(keys, i - 1))
                | (keys[i] == F.get(keys, i + 1)),
            ),
        )
        starts = F.transform(
            duplicates, lambda ngram: F.substring_index(ngram, " ", -1).cast("int")
        )
        positions = F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(ngram_size))),
        )
        return F.size(F.array_distinct(F.flatten(positions))).cast("long")

    return let(
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_sorted_ngrams),
        count_covered_words,
    )


def text_statistics(text: Column) -> dict[str, Column]:
    """Return the counts used by most rules, keyed by name. All are zero for null or empty text."""
    text = text_or_empty(text)
    return {
        "n_words": word_count(text),
        "word_chars": word_characters(text),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(text),
    }


def is_too_short(n_words: Column) -> Column:
    """Return whether a text has fewer than 50 words."""
    return n_words < 50


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Return whether more than half of the words are covered by repeated n-grams."""
    return 2 * n_repeat_words > n_words


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _line_match_predicate(
    pattern: str, max_fraction: float
) -> Callable[[Column], Column]:
    """Build a predicate that is true if more than ``max_fraction`` of the non-blank lines match."""

    def exceeds_threshold(lines: Column) -> Column:
        return F.size(
            F.filter(lines, lambda line: line.rlike(pattern))
        ) > max_fraction * F.size(lines)

    return lambda text: let(_non_blank_lines(text), exceeds_threshold)


def _has_abnormal_word_length(text: Column) -> Column:
    mean_length = F.try_divide(word_characters(text), word_count(text))
    return let(mean_length, lambda length: (length < 3) | (length > 10))


def _has_mostly_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: 2 * _count_duplicates(lines) > F.size(lines),
    )


def _is_mostly_uppercase(text: Column) -> Column:
    return 2 * _count_matches(text, r"\p{Lu}") > F.length(text)


def _has_few_alphabetic_words(text: Column) -> Column:
    return 5 * _count_matches(text, r"(?:\A|\s)[^\s\p{L}]++(?!\S)") > word_count(text)


# Substance rules reject texts with too little content; style rules check writing and formatting.
SUBSTANCE_RULES = (
    Rule("too_short", lambda text: is_too_short(word_count(text))),
    Rule(
        "repeated_words",
        lambda text: is_too_repetitive(repeated_words(text), word_count(text)),
    ),
)
STYLE_RULES = (
    Rule("word_length", _has_abnormal_word_length),
    Rule("symbols", lambda text: 10 * symbol_count(text) > word_count(text)),
    Rule("few_lettered_words", _has_few_alphabetic_words),
    Rule("capitals", _is_mostly_uppercase),
    Rule("duplicate_lines", _has_mostly_duplicate_lines),
    Rule("bullet_lines", _line_match_predicate(r"\A\s*[-*•‣◦]", 0.9)),
    Rule("ellipsis_lines", _line_match_predicate(r"(?:\.\.\.|…)\s*\z", 0.3)),
    Rule("placeholder", lambda text: text.rlike("(?i)lorem ipsum")),
)
STANDARD_RULES = SUBSTANCE_RULES + STYLE_RULES


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[RuleProfile]:
    """Profile the rules on about ``sample_rows`` texts; sort by descending rejections per nanosecond.

    The executor's clock is read between rules, so one job measures all of them without including
    scan or scheduling overhead. Rules that reject nothing come last, cheapest first. An empty
    DataFrame leaves the order unchanged.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(text_or_empty().alias("text")).sample(fraction, seed)

    def read_nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    trace = [read_nano_time()]
    for rule in rules:
        trace += [
            F.when(rule.rejects(F.col("text")), 1).otherwise(0).cast("long"),
            read_nano_time(),
        ]
    steps = F.col("steps")
    means = [
        F.array(F.avg(steps[i + 1]), F.avg(steps[i + 2] - steps[i]))
        for i in range(0, 2 * len(rules), 2)
    ]
    metrics = (
        sample.select(F.array(*trace).alias("steps")).agg(F.array(*means)).first()[0]
    )
    profiles = [
        RuleProfile(rule, rejection_rate or 0.0, max(nanoseconds or 0.0, 1.0))
        for rule, (rejection_rate, nanoseconds) in zip(rules, metrics, strict=True)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected / profile.nanoseconds,
            profile.nanoseconds,
        ),
    )


def first_failed_rule(text: Column, profiles: Sequence[RuleProfile]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""
    failed_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for profile in profiles:
        failed_rule = failed_rule.when(
            profile.rule.rejects(text_or_empty(text)), profile.rule.name
        )
    return failed_rule


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first failed rule or null.

    All rows are preserved. Each is evaluated on its own full text, with null treated as empty. If a
    text fails multiple rules, the profiled order determines which is reported; ``kept`` does not
    depend on the order.
    """
    failed_rule = first_failed_rule(
        F.col("text"), profile_rules(docs, rules, sample_rows)
    )
    return docs.withColumn("rejected_by", failed_rule).withColumn(
        "kept", F.isnull("rejected_by")
    )
