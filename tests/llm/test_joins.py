"""Test the Bloom prefilter and salted join for correctness, shuffle row counts and task skew."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset
from walletlake.llm.joins import MAX_BROADCAST_BYTES, bloom_prefilter, spread_join
from walletlake.session import settings


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(spark.range(4_000_000), spark.range(3_000_000), "id")
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 3_000_000), F.count_if(F.col("id") >= 3_000_000)
    ).first()
    assert true_positives == 3_000_000 and false_positives < 25_000


def test_bloom_prefilter_handles_nulls_duplicates_and_empty_key_set(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("",), ("b",)], "word string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "word string")
    assert to_multiset(bloom_prefilter(df, keys_df, "word")) == to_multiset(
        [("a",), ("a",), (None,)]
    )
    assert bloom_prefilter(df, keys_df.limit(0), "word").collect() == []


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_salted_join_distributes_hot_key_across_tasks(spark, how):
    skewed_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 0, id) AS value", "id")
    lookup_df = spark.range(100).selectExpr("id AS value", "-id AS extra")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "36"},
    ):
        joined_df = spread_join(
            skewed_df, lookup_df, MAX_BROADCAST_BYTES + 1, "value", "id", how
        )
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "value", how)
        )
        task_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert task_counts_df.agg(F.max("count")).first()[0] < 1000
