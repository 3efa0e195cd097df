"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, explain_plan, rows
from tidemark.operators.numbering import assign_ids, assign_group_ids
from tidemark.operators.skew import BLOCK_COL, SkewAwareGroups, join_lookup
from tidemark.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half of which share the same key."""
    return spark.range(6000, numPartitions=24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup = spark.range(3000).selectExpr("CAST(id AS INT) AS k", "id * 2 AS v")
    joined = join_lookup(skewed, lookup, "k", how)
    assert "_salt" in explain_plan(joined) and "Broadcast" not in explain_plan(joined)
    assert rows(joined) == rows(skewed.join(lookup, "k", how))


def test_hot_key_is_distributed_across_partitions(spark, as_if_large, skewed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_lookup(skewed, spark.range(6000).toDF("k"), "k")
        partition_counts = rows(
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(count for _, count in partition_counts) < 1500


def test_small_lookup_is_broadcast_despite_overestimated_size(spark):
    large_df = spark.range(10**9).toDF("k")
    overestimated_df = spark.range(5_000_000).filter("id % 1000000 = 0").toDF("k")
    assert "BroadcastHashJoin" not in explain_plan(large_df.join(overestimated_df, "k"))
    assert "BroadcastHashJoin" in explain_plan(
        join_lookup(large_df, overestimated_df, "k")
    )


def test_highly_compressed_large_table_is_not_broadcast(spark):
    names_df = spark.range(500_000).selectExpr("id AS k", "repeat('name', 40) AS name")
    compressed_df = materialize(names_df)
    large_df = spark.range(10**7).toDF("k")
    assert "BroadcastHashJoin" in explain_plan(large_df.join(compressed_df, "k"))
    assert "Broadcast" not in explain_plan(join_lookup(large_df, compressed_df, "k"))
    assert "Broadcast" not in explain_plan(join_lookup(compressed_df, large_df, "k"))


def test_skewed_group_is_split_into_ordered_blocks(spark, as_if_large):
    df = spark.range(4000).selectExpr("0 AS k", "id")
    groups = SkewAwareGroups(df, ["k"])
    blocks = groups.cut(groups.split(df)[1], ["id"])
    block_ranges = rows(blocks.groupBy(BLOCK_COL).agg(F.min("id"), F.max("id")))
    assert len(block_ranges) == 8
    assert all(
        prev[2] + 1 == curr[1] for prev, curr in zip(block_ranges, block_ranges[1:])
    )


def test_preceding_aggregates_match_python_reference(spark, either_size):
    choice = random.Random(0).choice
    records = [
        (choice([None, 1, 1, choice(range(50))]), n, choice([None, *range(-9, 99)]))
        for n in range(500)
    ]
    df = create_df(spark, "k int, n int, v int", records)
    aggregations = {"total": (F.sum, "v"), "high": (F.max, "v"), "low": (F.min, "v")}

    expected = []
    for k, n, v in records:
        preceding = [w for j, m, w in records if j == k and m > n and w is not None]
        expected.append(
            (
                k,
                n,
                v,
                *(agg(preceding) if preceding else None for agg in (sum, max, min)),
            )
        )
    assert rows(
        SkewAwareGroups(df, ["k"]).preceding(df, [F.desc("n")], **aggregations)
    ) == sort_rows(expected)


def test_ids_are_distinct_ordered_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id DIV 3 AS parent", "id % 3 AS place")
    first, second = (
        rows(
            assign_ids(df.repartition(num_partitions), "id", 500, ["parent"], ["place"])
        )
        for num_partitions in (1, 7)
    )
    ids = [row[2] for row in first]
    assert first == second
    assert len(set(ids)) == 3000 and 500 < min(ids) and max(ids) < 500 + 2 * 3000
    assert all(a < b < c for a, b, c in zip(ids[::3], ids[1::3], ids[2::3]))


@pytest.mark.parametrize("aggregated", [True, False])
def test_assign_group_ids_uses_single_shuffle(spark, aggregated):
    df = spark.range(3000, numPartitions=20).selectExpr("string(id) AS name")
    groups = df.groupBy("name").count() if aggregated else df
    groups_with_ids = assign_group_ids(groups, "id", 2**40, ["name"])
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", explain_plan(groups_with_ids), re.MULTILINE
            )
        )
        == 1
    )
    ids = [group_id for (group_id,) in rows(groups_with_ids, "id")]
    assert len(set(ids)) == 3000 and 2**40 < min(ids) and max(ids) <= 2**40 + 8 * 3000
