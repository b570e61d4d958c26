"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    close,
    documents,
    reference_connected_components,
    generate_text,
    read_sample_rows,
    reference_simhash_groups,
    add_conflicting_columns,
)
from walletlake.llm.jobs import near_duplicate_report
from walletlake.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def test_fingerprint_ignores_only_ascii_case_and_whitespace():
    assert fingerprint(b"One  TWO\nthree four") == fingerprint(b"one two three four")
    assert fingerprint("É".encode()) != fingerprint("é".encode())
    assert fingerprint(b" \n") == 0


def test_fingerprint_bit_is_zero_on_tie():
    assert fingerprint(b"a b c d") == fingerprint(b"a b c") & fingerprint(b"b c d")


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_near_duplicate_pairs_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    unsigned = [0, 2**63, 2**64 - 1]
    for _ in range(150):
        unsigned.append(
            rng.choice(unsigned)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    fingerprints = {value - 2**63 for value in unsigned}
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
    ).collect()
    assert reference_connected_components(
        fingerprints, pairs
    ) == reference_connected_components(fingerprints, close(fingerprints, distance))


def test_groups_match_reference_for_edge_cases_and_chained_edits(spark):
    edit_chain = [(100 - step, generate_text(7, 2000 + 4 * step)) for step in range(25)]
    rows = [
        *EDGE_CASE_ROWS,
        *edit_chain,
        (200, "a"),
        (201, "A"),
        (202, "a b"),
        (None, "only nameless"),
    ]
    expected = reference_simhash_groups(rows)
    assert len({value for _, value, _ in expected}) > len(
        {group for _, _, group in expected}
    )
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert to_multiset(
        [(doc_id, value % 2**64, group) for doc_id, value, group in actual]
    ) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    duplicates = [(doc_id, generate_text(8, 50)) for doc_id in range(900, 0, -1)]
    expected = [
        *(EDGE_CASE_ROWS[index] for index in (0, 1, 4, 5, 7, 8, 9)),
        duplicates[-1],
    ]
    assert to_multiset(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    ) == to_multiset(add_conflicting_columns(expected))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_simhash_groups(read_sample_rows(data_dir))
    ]
    assert to_multiset(near_duplicate_report(spark, data_dir)) == to_multiset(expected)
