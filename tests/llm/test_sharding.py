"""Test sharding for balanced row counts, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_sample_rows,
)
from walletlake.llm.jobs import shard_plan
from walletlake.llm.sharding import assign_shards, allocate_quotas, write_shards
from walletlake.session import settings


def assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(assignments)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def shards_by_text(assignments) -> dict[int, Counter]:
    counts_by_checksum = defaultdict(Counter)
    for row in assignments:
        counts_by_checksum[row.text_crc32][row.shard] += 1
    return counts_by_checksum


def test_quotas_never_exceed_shard_capacity():
    rng = random.Random(1)
    for _ in range(300):
        spare_capacity = [rng.choice([0, 1, 30]) for _ in range(4)]
        demand = {
            (src, dst): rng.randrange(1, 20)
            for src in range(4)
            for dst in range(4)
            if src != dst and rng.random() < 0.7
        }
        neutral_moves = {shard_pair: rng.choice([0, 0, 3]) for shard_pair in demand}
        quotas = allocate_quotas(demand, spare_capacity, neutral_moves)
        assert quotas.keys() <= demand.keys()
        for shard_pair, requested in demand.items():
            assert (
                min(requested, demand.get(shard_pair[::-1], 0))
                <= quotas[shard_pair]
                <= requested + neutral_moves[shard_pair]
            )
            spare_capacity[shard_pair[0]] += quotas[shard_pair]
            spare_capacity[shard_pair[1]] -= quotas[shard_pair]
        assert min(spare_capacity) >= 0


def test_full_shards_swap_rows_via_cycles_and_neutral_moves():
    quotas = allocate_quotas(
        {(0, 1): 5, (1, 2): 2, (2, 0): 3}, room=[0, 0, 0], indifferent={(1, 0): 1}
    )
    assert quotas == {(0, 1): 3, (1, 2): 2, (2, 0): 2, (1, 0): 1}


def test_splits_oversized_group_and_colocates_most_small_groups(spark):
    rows = [
        (n, "hot" if n % 3 == 0 else f"copy {n // 6}" if n < 300 else f"single {n}")
        for n in range(1003)
    ]
    assignments = assign_shards(documents(spark, rows), 10).collect()
    assert_balanced_and_contiguous(assignments, 10)
    groups = shards_by_text(assignments)
    assert max(groups.pop(zlib.crc32(b"hot")).values()) >= 60
    assert sum(len(shards) > 1 for shards in groups.values()) <= 2


def test_balances_bytes_with_skewed_document_sizes(spark):
    rows = [(n, f"{n:04d}" * (500 if n % 20 == 0 else 1)) for n in range(4000)]
    shard_sizes = (
        assign_shards(documents(spark, rows), 8)
        .groupBy("shard")
        .sum("n_bytes")
        .collect()
    )
    assert [size for _, size in shard_sizes] == pytest.approx(
        [sum(len(text) for _, text in rows) / 8] * 8, rel=0.1
    )


def test_reduces_cut_of_explicit_edges_without_spare_capacity(spark):
    rng = random.Random(2)
    edges = [
        (n, n // 60 * 60 + rng.randrange(60)) for n in range(240) for _ in range(5)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, None), (1, 999)], "source long, target long"
    )
    assignments = assign_shards(
        documents(spark, [(n, "") for n in range(240)]), 4, edges_df, max_steps=8
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_id[src] != shard_by_id[dst] for src, dst in edges) < 0.35 * len(
        edges
    )


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS, 40), ([], 2)]
)
def test_assigns_all_edge_case_rows(spark, rows, shards):
    assignments = assign_shards(documents(spark, rows), shards).collect()
    assert_balanced_and_contiguous(assignments, shards)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset([row[:3] for row in assignments]) == to_multiset(
        [
            (doc_id, len(content), zlib.crc32(content))
            for doc_id, content in encoded_rows
        ]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS + [(None, "nameless copy")] * 20, []])
def test_writes_edge_case_rows_to_assigned_shard_and_slot(spark, tmp_path, rows):
    docs = documents(spark, rows)
    assignments_df = assign_shards(docs, 3)
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert to_multiset(
        [(row["doc_id"], row["text"]) for row in written_rows]
    ) == to_multiset(rows)
    assert all(
        row[name] == name
        for row in written_rows
        for name in CONFLICTING_COLUMNS
        if name != "shard"
    )
    written_assignments = [
        (
            row["doc_id"],
            zlib.crc32((row["text"] or "").encode()),
            row["shard"],
            row["slot"],
        )
        for row in written_rows
    ]
    assert to_multiset(written_assignments) == to_multiset(
        assignments_df.drop("n_bytes")
    )


def test_sample_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, sample_dir, tmp_path
):
    assignments = shard_plan(spark, sample_dir).collect()
    assert_balanced_and_contiguous(assignments, 40)
    assert all(len(shards) == 1 for shards in shards_by_text(assignments).values())
    assert {row.doc_id: row.size for row in assignments} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in read_sample_rows(sample_dir)
    }

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_shards(docs, assign_shards(docs, 40), str(tmp_path / "shards"))
    written_ids = pq.read_table(tmp_path / "shards" / "shard=7")["doc_id"].to_pylist()
    assert written_ids == [
        row.doc_id
        for row in sorted(assignments, key=lambda row: row.slot)
        if row.shard == 7
    ]
