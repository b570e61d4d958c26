"""Sentence-based licence detection, following German, Manabe and Inoue (ASE 2010).

Each text is split into sentences. Those containing legal terms are normalised and mapped to the ids of known licence
sentences. Ordered rules then match sequences of ids to licences. The scan runs in a single pass using only built-in
functions, with no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.license_rules import (
    CATEGORIES,
    LEGAL_TERMS,
    OPENING_SENTENCE_ID,
    RULES,
    SENTENCES,
    Rule,
)
from walletlake.llm.text import bind

UNKNOWN = "Unknown"

# Licence texts are hard-wrapped, so a single line break ends a sentence only before a field like "License: MIT". The
# dot in "v. 2.0" is not a sentence boundary.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)[\"')]?\s|\n[ \t\r#*/;-]*+(?:\n|(?=licen[cs]e ?[:=]))"
)

_NORMALISATIONS = (
    ("licence", "license"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(?: version | v ?|(?<=gpl)v)(?=\d)", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Return each row's `doc_id` and the licences detected in its full text.

    `licenses` lists every detected licence; `license` and `category` describe the most restrictive one, with ties
    broken by name. `sentence_ids` lists the matched sentences in text order, with "Unknown" for an unrecognised legal
    sentence. If no licence is detected, `license` is null and `category` is "unknown" when the text has legal
    sentences and "none" otherwise, including for null or empty text. Rows are processed independently, so null or
    duplicate ids pass through. Other columns are ignored.
    """
    identified_df = docs.select(
        "doc_id", _identify_sentences(sentences, legal_terms).alias("sentence_ids")
    )
    matched_df = identified_df.withColumn(
        "found", _apply_rules(F.col("sentence_ids"), rules)
    )
    most_restrictive = F.array_min("found")
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return matched_df.select(
        "doc_id",
        most_restrictive["license"].alias("license"),
        F.coalesce(most_restrictive["category"], fallback_category).alias("category"),
        F.coalesce(F.array_distinct(F.col("found.license")), F.array()).alias(
            "licenses"
        ),
        "sentence_ids",
    )


def _identify_sentences(
    sentences: Mapping[str, str], legal_terms: Sequence[str]
) -> Column:
    # A lookahead on the first character avoids trying every term at most positions.
    first_chars = re.escape("".join(sorted({term[0] for term in legal_terms})))
    legal_pattern = (
        f"(?=[{first_chars}])(?:"
        + "|".join(r"[\W_]+".join(map(re.escape, t.split())) for t in legal_terms)
        + ")"
    )

    def match_sentence(sentence: Column) -> Column:
        matched_ids = F.array_compact(
            F.array(
                *(
                    F.when(sentence.rlike(pattern), name)
                    for name, pattern in sentences.items()
                )
            )
        )
        return bind(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
        )

    all_sentences = F.split(
        F.lower(F.coalesce("text", F.lit(""))), _SENTENCE_END_PATTERN
    )
    legal_sentences = F.filter(
        all_sentences, lambda sentence: sentence.rlike(legal_pattern)
    )
    return F.flatten(
        F.transform(F.transform(legal_sentences, _normalise), match_sentence)
    )


def _normalise(sentence: Column) -> Column:
    sentence = F.concat(F.lit(" "), sentence, F.lit(" "))
    for pattern, replacement in _NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rules, or null if there are no ids. Rules apply in order and consume the ids they match."""
    rule_array = F.array(
        *(
            F.struct(
                F.lit(CATEGORIES.index(rule.category)).alias("leniency"),
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
                F.lit("".join(f"<{name}>" for name in rule.sentences)).alias(
                    "sequence"
                ),
            )
            for rule in rules
        )
    )

    def build_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("left"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        without_opening = F.replace(
            acc["left"],
            F.concat(F.lit(f"<{OPENING_SENTENCE_ID}>"), rule["sequence"]),
            rule["sequence"],
        )
        next_state = build_state(
            F.replace(without_opening, rule["sequence"], F.lit("|")),
            F.concat(acc["found"], F.array(rule)),
        )
        return F.when(F.contains(acc["left"], rule["sequence"]), next_state).otherwise(
            acc
        )

    initial_state = build_state(
        F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")),
        F.slice(rule_array, 1, 0),
    )
    return F.when(
        F.size(sentence_ids) > 0,
        F.aggregate(rule_array, initial_state, apply_rule)["found"],
    )
