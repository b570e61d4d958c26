"""Tests for keyed store writes, read isolation and compaction."""

import random
import shutil
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows
from walletlake.operators.merge import set_columns
from walletlake.schemas import ACTIVITY, GENDERS, Table
from walletlake.session import settings, run_concurrently
from walletlake.sources import warehouse
from walletlake.sources.files import Location
from walletlake.sources.store import ConcurrentLoadError, KeyedStore
from walletlake.sources.warehouse import Warehouse

PEOPLE = Table("people", {"id": "bigint", "name": "string", "age": "int"}, key=("id",))
REPLACE = set_columns("name", "age")


def create_store(spark, store_dir, **options) -> KeyedStore:
    return KeyedStore(Location(spark, str(store_dir)), PEOPLE, **options)


def people(spark, *rows):
    return spark.createDataFrame(list(rows), PEOPLE.ddl).coalesce(1)


def create_people_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id", "md5(string(id)) AS name", "int(id % 90) AS age"
    )


def test_upsert_writes_only_changed_records(spark, tmp_path):
    store = create_store(spark, tmp_path)
    assert collect_sorted_rows(store.read()) == []
    store.upsert(people(spark, (1, "a", None), (2, "b", 2), (3, "c", None)), REPLACE)
    result = store.upsert(
        people(spark, (1, "a", 5), (2, None, 2), (3, "c", None), (4, None, None)),
        REPLACE,
    )
    assert (result.keys, result.inserted, result.version.added) == (4, 1, 4)
    assert collect_sorted_rows(result.written) == [
        (1, "a", 5, "updated"),
        (2, None, 2, "updated"),
        (4, None, None, "inserted"),
    ]
    assert collect_sorted_rows(store.read()) == [
        (1, "a", 5),
        (2, None, 2),
        (3, "c", None),
        (4, None, None),
    ]

    version_before = store.version()
    assert collect_sorted_rows(store.upsert(store.read(), REPLACE).written) == []
    assert store.version() == version_before


def test_partial_upsert_preserves_other_columns(spark, tmp_path):
    store = create_store(spark, tmp_path)
    store.rewrite(people(spark, (1, "a", 1)), REPLACE)
    store.upsert(
        spark.createDataFrame([(1, 9), (2, 8)], "id bigint, age int"),
        set_columns("age"),
    )
    assert collect_sorted_rows(store.read()) == [(1, "a", 9), (2, None, 8)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = create_store(spark, tmp_path)
    store.upsert(people(spark, (1, "a", 1)), REPLACE)
    original_df = store.read()
    store.rewrite(people(spark, (1, "b", 2)), REPLACE)
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(store.read(store.version(1)))
        == [(1, "a", 1)]
    )
    assert store.superseded() == store.version(1).folders
    assert store.superseded(keep_versions=2) == []


def test_failed_upsert_leaves_store_unchanged(spark, tmp_path):
    store = create_store(spark, tmp_path)
    store.upsert(people(spark, (1, "a", 1)), REPLACE, {"step": 1})
    failing_df = create_people_df(spark, 100).withColumn(
        "name", F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        store.upsert(failing_df, REPLACE, {"step": 2})
    assert collect_sorted_rows(store.read()) == [(1, "a", 1)]
    assert store.version().progress == {"step": 1}


def test_upsert_raises_on_commit_conflict(spark, tmp_path):
    store = create_store(spark, tmp_path)

    def merge_with_concurrent_write(stored, incoming):
        store.upsert(people(spark, (1, "first", 1)), REPLACE)
        return REPLACE(stored, incoming)

    with pytest.raises(ConcurrentLoadError):
        store.upsert(people(spark, (2, "second", 2)), merge_with_concurrent_write)
    assert collect_sorted_rows(store.read()) == [(1, "first", 1)]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    store = create_store(spark, tmp_path)
    writer_ids = range(8)
    barrier = Barrier(len(writer_ids))

    def try_commit(writer_id: int) -> bool:
        base_version = store.version()
        barrier.wait(timeout=60)
        try:
            store._publish(base_version, {"winner": writer_id})
        except ConcurrentLoadError:
            return False
        return True

    for _ in range(20):
        committed = run_concurrently(spark, try_commit, writer_ids)
        assert [writer_id for writer_id in writer_ids if committed[writer_id]] == [
            store.version().progress["winner"]
        ]


@pytest.mark.parametrize("bucket_bytes", [2**27, 200])
def test_store_matches_dict_model_across_upserts_deletes_and_compaction(
    spark, tmp_path, bucket_bytes
):
    store = create_store(spark, tmp_path, bucket_bytes=bucket_bytes)
    expected, rng = {}, random.Random(3)
    for operation in (
        None,
        "delete",
        store.fold_changes,
        store.compact,
        "delete",
        None,
    ):
        rows = {
            key: (key, rng.choice(["a", None]), rng.choice([1, None]))
            for key in rng.sample(range(12), 5)
        }
        store.upsert(people(spark, *rows.values()), REPLACE)
        expected |= rows
        if operation == "delete":
            expected = {key: row for key, row in expected.items() if key % 2}
            store.reconcile(people(spark, *expected.values()), store.version())
        elif operation:
            operation()
            assert len(store.version().changes) <= 1
        assert collect_sorted_rows(store.read()) == sorted(expected.values())
        assert store.snapshot(store.version()).count() + store.version().added == len(
            expected
        )


def test_upserts_never_rewrite_large_store_and_are_idempotent(spark, tmp_path):
    store = create_store(spark, tmp_path, bucket_bytes=100)
    store.rewrite(create_people_df(spark, 5000), REPLACE)
    for age in range(9):
        for _ in range(2):
            store.upsert(people(spark, (1, "a", age), (10 + age, "b", age)), REPLACE)
            assert (
                sum(
                    pq.read_metadata(file).num_rows
                    for file in tmp_path.rglob("*.parquet")
                )
                == 5002 + 2 * age
            )
    assert collect_sorted_rows(store.read().filter("length(name) = 1")) == [
        (1, "a", 8),
        *((10 + age, "b", age) for age in range(9)),
    ]


def test_small_upsert_prunes_unrelated_buckets(spark, tmp_path):
    store = create_store(spark, tmp_path, bucket_bytes=16_000)
    store.rewrite(create_people_df(spark, 5000), REPLACE)
    store.lay_out()
    files = list(Path(store.version().snapshot.removeprefix("file:")).glob("*.parquet"))
    unrelated_files = [
        file
        for file in files
        if not {7, 8} & set(pq.read_table(file)["id"].to_pylist())
    ]
    assert len(files) == 16 and len(unrelated_files) >= 14
    # Corrupt the unrelated buckets so that reading any of them fails the test.
    for file in unrelated_files:
        file.write_bytes(b"damaged")
    incoming_df = spark.createDataFrame([(7, 7), (8, 80)], "id int, age int")
    assert collect_sorted_rows(
        store.upsert(incoming_df, set_columns("age")).written.drop("name")
    ) == [(8, 80, "updated")]
    assert collect_sorted_rows(
        store.read(around=incoming_df).filter("id IN (7, 8)").drop("name")
    ) == [(7, 7), (8, 80)]


def test_writes_preserve_columns_added_by_other_writers(spark, tmp_path):
    store = create_store(spark, tmp_path)
    extended_store = KeyedStore(store.location, PEOPLE.with_columns(mark="int"))
    extended_store.upsert(
        people(spark, (1, "a", 1)).withColumn("mark", F.lit(9)),
        set_columns("name", "mark"),
        {"step": 1},
    )
    store.upsert(people(spark, (1, "b", 2)), REPLACE)
    store.compact()
    store.rewrite(people(spark, (1, "c", 3), (2, "d", 4)), REPLACE)
    assert collect_sorted_rows(extended_store.read()) == [
        (1, "c", 3, 9),
        (2, "d", 4, None),
    ] and store.version().progress == {"step": 1}


def test_large_store_is_bucketed_and_not_shuffled_in_joins(spark, tmp_path):
    store = create_store(spark, tmp_path / "it's a store", bucket_bytes=16_000)
    store.rewrite(create_people_df(spark, 5000), REPLACE)
    store.lay_out()
    assert store.version().buckets == 16 and spark.catalog.listTables() == []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = (
            people(spark, (7, "a", 1), (9000, "b", 2))
            .select("id")
            .join(store.read(), "id", "left")
        )
        assert get_physical_plan(joined_df).count("Exchange") == 1
        assert collect_sorted_rows(joined_df.drop("name")) == [(7, 7), (9000, None)]


def test_copied_store_is_self_contained(spark, tmp_path):
    create_store(spark, tmp_path / "old").upsert(people(spark, (1, "a", 1)), REPLACE)
    copied_store = create_store(
        spark, shutil.copytree(tmp_path / "old", tmp_path / "new")
    )
    assert collect_sorted_rows(copied_store.read()) == [(1, "a", 1)]
    assert all("/new/" in path for path in copied_store.read().inputFiles())


def test_reading_missing_table_raises(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.records(ACTIVITY)
    with pytest.raises(FileNotFoundError):
        tables.lookup(GENDERS)


def test_tsv_lookup_maps_columns_by_position_and_is_broadcast_only_when_small(
    spark, tmp_path, monkeypatch
):
    Path(tmp_path / "genders.tsv").write_text("code\tlabel\n1\twoman\n2\tman\n")
    tables = Warehouse(spark, str(tmp_path))
    users_df = spark.range(3).withColumnRenamed("id", "gender")
    assert collect_sorted_rows(tables.lookup(GENDERS)) == [(1, "woman"), (2, "man")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            users_df.join(tables.lookup(GENDERS), "gender")
        )
        monkeypatch.setattr(warehouse, "MAX_BROADCAST_BYTES", 10)
        assert "Broadcast" not in get_physical_plan(
            users_df.join(tables.lookup(GENDERS), "gender")
        )
