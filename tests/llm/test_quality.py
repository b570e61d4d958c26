"""Test quality filtering: hand-computed metrics, individual rules and the physical plan."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_corpus_sql,
    documents,
    generate_text,
    read_sample_rows,
    sliding_windows,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, get_physical_plan
from walletlake.llm.jobs import quality_report
from walletlake.llm.quality import Rule, assess_quality, filter_by_quality
from walletlake.llm.sql import QUALITY_REPORT

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 5 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_hand_computed_values(spark):
    # Every word except "é<>" is in a repeated 5-gram: "a b c d e" occurs three times, and "e a b c d" twice.
    text = "a b c d e\n\n \n\na b c d e\né<> a b c d e\r\na b c d"
    assert to_multiset(
        assess_quality(documents(spark, [(1, text)])).select(BASE_COLUMNS)
    ) == to_multiset([(1, 20, 22, 2, 1, 19, True)])


def test_counts_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\r\n"], k=n)))
        for n in range(120)
    ]
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    assert to_multiset(
        assess_quality(documents(spark, rows)).select(BASE_COLUMNS)
    ) == to_multiset(expected)


def test_each_rule_rejects_only_its_target_text(spark):
    lines = [generate_text(seed, 12) for seed in range(8)]
    failing_text_by_rule = {
        "word_length": " ".join(word * 9 for word in generate_text(1, 30).split()),
        "symbol_ratio": generate_text(2, 30).replace(" ", " | "),
        "stop_word_ratio": " ".join(f"item{i}" for i in range(60)),
        "stutter_ratio": " ".join(
            f"{word} {word}" for word in generate_text(3, 8).split()
        ),
        "duplicate_line_ratio": "\nmore\nback\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    quality_df = assess_quality(
        documents(
            spark, list(enumerate(["\n".join(lines), *failing_text_by_rule.values()]))
        )
    )
    expected = [
        (0, False, True, []),
        *(
            (doc_id, False, False, [rule_name])
            for doc_id, rule_name in enumerate(failing_text_by_rule, 1)
        ),
    ]
    assert to_multiset(
        quality_df.select("doc_id", "base_failed", "kept", "broken_rules")
    ) == to_multiset(expected)


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs = documents(
        spark, [(length, generate_text(1, length)) for length in (9, 10, 11, 12, 13)]
    )
    assert sorted(
        row.doc_id
        for row in filter_by_quality(docs, [Rule("length", 11, 12)]).collect()
    ) == [11, 12]
    assert filter_by_quality(docs, rules=[], stop_words=[]).count() == 4
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty")


def test_filter_preserves_columns_and_duplicate_rows(spark):
    expected = [row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 10]
    assert to_multiset(
        filter_by_quality(documents(spark, EDGE_CASE_ROWS))
    ) == to_multiset(add_conflicting_columns(expected))
    assert assess_quality(documents(spark, [])).collect() == []


def test_sample_data_matches_sql_and_labels(spark, sample_dir):
    report = quality_report(spark, sample_dir).toArrow()
    assert_rows_equal(report, run_corpus_sql(sample_dir, QUALITY_REPORT))
    results_by_id = {row["doc_id"]: row for row in report.to_pylist()}
    labels = read_sample_rows(sample_dir, "labels", ["doc_id", "quality"])
    label_matches = [
        results_by_id[doc_id]["kept"] == label
        for doc_id, label in labels
        if not results_by_id[doc_id]["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_plan_is_single_pass_and_splits_text_once(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(assess_quality(docs))
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert plan.count("split(") == 1
