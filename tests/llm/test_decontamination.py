"""Test benchmark decontamination against an exact containment reference implementation."""

import random
import re

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    run_corpus_sql,
    documents,
    generate_text,
    shingles,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan
from walletlake.llm import joins
from walletlake.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from walletlake.llm.jobs import contamination_report
from walletlake.llm.sql import CONTAMINATION_REPORT
from walletlake.session import settings

EDGE_CASE_ITEMS = [
    (1, generate_text(2, 12)),
    (1, " ".join(LONG_TEXT.split()[-9:])),
    (None, generate_text(1, 10)),
    (2, None),
    (3, ""),
    (4, "the of and"),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS item", "0 AS size"
    )


def reference_contamination_pairs(rows, items):
    doc_shingles, item_shingles = (
        [(key, shingles(text)) for key, text in records]
        for records in (dict.fromkeys(rows), items)
    )
    return [
        (doc_id, item_id, len(a & b) / len(b))
        for doc_id, a in doc_shingles
        for item_id, b in item_shingles
        if b and 5 * len(a & b) >= 4 * len(b)
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**25, -1])
def test_finds_all_pairs_across_sizes_and_near_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    items = [
        (item_id, generate_text(100 + item_id, length))
        for item_id, length in enumerate([14, 24, 29, 54, 104, 404] * 3)
    ]
    rows = []
    for doc_id in range(300):
        item_words = rng.choice(items)[1].split()
        prefix = item_words[
            : 4 + round((len(item_words) - 4) * rng.choice([0.5, 0.75, 0.8, 0.8, 1]))
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, rng.choice([0, 20, 300, 3000]))} {' '.join(prefix)} end",
            )
        )
    expected = reference_contamination_pairs(rows, items)
    assert {pair[2] for pair in expected} == {0.8, 1.0}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
        # Bloom filters have a fixed size. Nothing else may be broadcast above the size limit.
        broadcast_joins = [
            line
            for line in get_physical_plan(matches_df).splitlines()
            if re.search(r"Broadcast\w*Join", line)
        ]
        assert any("sieve_block" not in line for line in broadcast_joins) == (
            broadcast_bytes > 0
        )
        assert to_multiset(matches_df) == to_multiset(expected)


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    item = "What is the capital of the made up land of Zubrowka"
    rows = [
        (1, 'Quiz: "WHAT is the capital\nof the made-up land of Zubrowka?"'),
        (2, "What is the capital of France"),
    ]
    flags_df = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(9, item), (8, item)])
    )
    assert to_multiset(flags_df) == to_multiset(
        [(1, True, [8, 9], 1.0), (2, False, [], 0.0)]
    )


def test_handles_edge_case_rows_and_items(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, EDGE_CASE_ITEMS)
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if not reference_contamination_pairs([row], EDGE_CASE_ITEMS)
    ]
    assert to_multiset(find_contamination(docs, benchmark_df)) == to_multiset(
        reference_contamination_pairs(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    )
    flags_df = flag_contaminated(docs, benchmark_df).select("doc_id", "contaminated")
    assert to_multiset(flags_df) == to_multiset(
        [(row[0], row not in clean_rows) for row in EDGE_CASE_ROWS]
    )
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        add_conflicting_columns(clean_rows)
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_larger_items_need_shorter_signatures(spark):
    sizes_df = spark.createDataFrame([(1,), (10,), (100,), (1000,)], "size int")
    depths = [
        depth
        for (depth,) in sizes_df.select(
            SearchConfig().depth(sizes_df["size"])
        ).collect()
    ]
    assert (
        depths == sorted(depths, reverse=True)
        and depths[0] > 0.999
        and depths[-1] < 0.03
    )
    with pytest.raises(ValueError):
        SearchConfig(threshold=0)


def test_sample_data_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, CONTAMINATION_REPORT)
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(contamination_report(spark, sample_dir), expected)
