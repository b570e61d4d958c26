"""Column expressions for word tokenization and n-grams."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split a text into an ordered array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference inside a lambda, which for a word array means once per word.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_ngrams(bound_words: Column, n: int, func: Callable[..., Column]) -> Column:
    """Apply `func` to the words of each n-gram, in order. `bound_words` must come from `bind`."""
    first_words = F.slice(
        bound_words, 1, F.greatest(F.size(bound_words) - n + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: func(
            word, *(bound_words[i + offset] for offset in range(1, n))
        ),
    )


def spaced(*parts: Column) -> Column:
    """Join words or arrays of words with single spaces."""
    return F.concat_ws(" ", *parts)
