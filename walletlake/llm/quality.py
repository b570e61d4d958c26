"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

There is no shuffle and no Python UDF, so the filter costs one scan at any scale.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.text import WORD_PATTERN, bind, spaced, map_ngrams, words

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be by this are at from have not
    der die und den von zu das mit sich des auf für ist im nicht dem eine ein als
    de la le et les en un du une est que pour dans qui au sur par pas avec
    el y los se del las por con no una para su es al lo
    """.split())

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The metrics available to rules, as (numerator, denominator) count fields.
METRICS = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive `low` and `high` thresholds for a metric, applied to texts with at least `from_words` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the rule, or null if the ratio's denominator is zero."""
        numerator, denominator = METRICS[self.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


RULES = (
    Rule("length", high=1_000_000),
    Rule("word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02, from_words=50),
    Rule("stutter_ratio", high=0.4),
    Rule("duplicate_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, the counts used by the metrics, `base_failed`, `kept` and `broken_rules`.

    `base_failed` is independent of `rules`: it is true if the text has fewer than 10 words or if duplicate 5-grams
    cover more than 20% of its words. Null text is treated as empty and therefore fails. Rows are evaluated
    independently on their full text, so null or duplicate ids pass through. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all their columns."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def check_thresholds(counts: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        )
        rule_results = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        violations = F.array_compact(rule_results)
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (F.size(violations) == 0))
            .withField("broken_rules", violations)
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    return bind(
        bind(
            parts,
            lambda bound: _compute_counts(
                text, bound["words"], bound["lines"], stop_words
            ),
        ),
        check_thresholds,
    )


def _compute_counts(
    text: Column, all_words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(items: Column, predicate: Callable[..., Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def is_stop_word(word: Column) -> Column:
        is_short = F.octet_length(word) <= max(
            (len(stop_word.encode()) for stop_word in stop_words), default=0
        )
        return is_short & F.lower(word).isin(sorted(stop_words))

    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_stop_words": count_matches(all_words, is_stop_word),
        "n_stutters": count_matches(
            all_words, lambda word, i: word == F.get(all_words, i - 1)
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matches(
            lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": count_matches(
            lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN)
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting the n-grams makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    indexed_ngrams = F.transform(
        map_ngrams(all_words, REPEAT_WINDOW, spaced),
        lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start")),
    )
    # Skip the sort when all n-gram hashes are distinct, which is the case for most texts.
    distinct_hashes = F.array_distinct(map_ngrams(all_words, REPEAT_WINDOW, F.xxhash64))
    all_distinct = F.size(distinct_hashes) > F.size(all_words) - REPEAT_WINDOW
    return F.when(all_distinct, 0).otherwise(
        bind(
            bind(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
