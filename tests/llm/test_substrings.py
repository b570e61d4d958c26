"""Test substring deduplication against brute force, including hash collisions and multi-hop routing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    run_corpus_sql,
    documents,
    generate_text,
    words,
    reference_substring_dedup,
)
from tests.support import assert_rows_equal
from walletlake.llm import packets, substrings
from walletlake.llm.jobs import substring_report
from walletlake.llm.sql import SUBSTRING_REPORT
from walletlake.llm.substrings import (
    deduplicate_substrings,
    find_duplicate_passages,
    find_duplicate_spans,
)


def get_remaining_words(rows) -> list[tuple]:
    return [(row.doc_id, words(row.text)) for row in rows]


def test_dedup_preserves_whitespace_and_matches_against_original_text(spark):
    rows = [
        (1, "a b c d  x a b c"),
        (2, " p\tq a b\nc d\nr  s "),
        (3, "q a b then b c d and b c d"),
        (4, "a b c"),
        (5, "A b c, a b"),
    ]
    result = deduplicate_substrings(
        documents(spark, rows), k=3, report_as="cuts"
    ).collect()
    assert sorted(
        (row.doc_id, row.text, [tuple(span) for span in row.cuts]) for row in result
    ) == [
        (1, "a b c d  x a b c", []),
        (2, " p\tq\nr  s ", [(2, 4)]),
        (3, "then and", [(0, 3), (4, 3), (8, 3)]),
        (4, "", [(0, 3)]),
        (5, "A b c, a b", []),
    ]


@pytest.mark.parametrize(("hash_bits", "fan_out"), [(36, 1024), (2, 3)])
def test_overlapping_duplicates_match_brute_force_regardless_of_hash_width(
    spark, monkeypatch, hash_bits, fan_out
):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", fan_out)
    rng = random.Random(hash_bits)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abc", k=rng.randrange(50))))
        for _ in range(120)
    ]
    rows += [(200, "a " * 300), (201, "a b " * 200), (202, "a " * 20)]
    result = deduplicate_substrings(
        documents(spark, rows), k=7, hash_bits=hash_bits
    ).collect()
    assert to_multiset(get_remaining_words(result)) == to_multiset(
        reference_substring_dedup(rows, 7)
    )


def test_edge_case_rows_preserve_columns(spark):
    result = deduplicate_substrings(documents(spark, EDGE_CASE_ROWS)).collect()
    assert to_multiset(get_remaining_words(result)) == to_multiset(
        reference_substring_dedup(EDGE_CASE_ROWS)
    )
    assert {row[2:] for row in result} == {tuple(CONFLICTING_COLUMNS)}
    assert {(row.doc_id, row.text) for row in result} >= {
        (-7, None),
        (-6, ""),
        (None, generate_text(2, 40)),
    }


def test_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_long_duplicate_yields_single_span_with_source(spark):
    passage = " ".join(LONG_TEXT.split()[100:50_100])
    rows = [(9, f"one two {passage} three"), (5, generate_text(5, 50)), (4, LONG_TEXT)]
    assert to_multiset(find_duplicate_spans(documents(spark, rows))) == to_multiset(
        [(9, 2, 50_000, 4, 100)]
    )


def test_passages_split_at_graph_branch_points(spark):
    rows = [
        (1, "x a b c d e f g y"),
        (2, "a b c d e f g"),
        (3, "q c d e z"),
        (4, "c d e"),
        (5, "a b c d e f g"),
    ]
    expected = [(1, 1, 4, 3), (1, 3, 3, 5), (1, 4, 4, 3)]
    assert to_multiset(
        find_duplicate_passages(documents(spark, rows[::-1]), k=3)
    ) == to_multiset(expected)


def test_passage_in_all_documents_is_preaggregated_per_block_without_skew():
    routes = [packets.Route.to(name, 10) for name in ("edge", "leader")]
    bin_sizes = Counter()
    for ids in np.split(np.arange(10_000), 200):
        block = pa.record_batch(
            {
                "doc_id": ids,
                "variant": ids * 0,
                "text": [generate_text(1, 13)] * len(ids),
            }
        )
        for route, bin_id, size, _ in zip(
            *substrings._emit_block_edges(13, 2**40, *routes, block)
        ):
            bin_sizes[route, bin_id] += size
    assert [size for (route, _), size in bin_sizes.items() if route == "edge"] == [200]
    assert bin_sizes.total() == 10_000 and max(bin_sizes.values()) < 2000


def test_sample_data_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, SUBSTRING_REPORT)
    assert any(expected["n_removed"].to_pylist())
    assert_rows_equal(substring_report(spark, sample_dir), expected)
