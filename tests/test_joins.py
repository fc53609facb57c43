"""Tests that lookup joins match a regular join under both broadcast and shuffle strategies."""

import pytest
from pyspark.sql import functions as F

from lotwise.operators.joins import lookup_join
from tests.support import collect_multiset, make_df, get_physical_plan, setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SKEWED_KEYS = [*["hot"] * 40, *[None] * 20, "a", "b", "b", "unlisted"]
LOOKUP_ROWS = [
    ("hot", "x"),
    ("a", "y"),
    ("a", "z"),
    (None, "nobody"),
    ("b", None),
    ("unused", "w"),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [
        ("left", False),
        ("left", True),
        ("inner", False),
        ("semi", True),
        ("anti", False),
    ],
)
def test_lookup_join_matches_regular_join(spark, threshold, how, nulls_match):
    df = make_df(spark, "number int, key string", list(enumerate(SKEWED_KEYS)))
    lookup_df = make_df(spark, "key string, label string", LOOKUP_ROWS)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected = collect_multiset(
        df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
        assert (
            collect_multiset(lookup_join(df, lookup_df, ["key"], how, nulls_match))
            == expected
        )


def test_broadcast_size_estimate_includes_string_bytes(spark):
    df = make_df(spark, "key string", [("a",)])
    small_df, large_df = (
        make_df(spark, "key string, label string", [("a", "x" * n)]) for n in (10, 5000)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "1k"):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(df, small_df, ["key"])
        )
        assert "SortMergeJoin" in get_physical_plan(lookup_join(df, large_df, ["key"]))


def test_identical_rows_with_skewed_key_are_spread_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 8).select(F.lit("hot").alias("key"))
    lookup_df = make_df(spark, "key string, label string", LOOKUP_ROWS)
    with (
        setting(spark, BROADCAST_THRESHOLD_KEY, "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100"),
    ):
        rows_per_partition = collect_multiset(
            lookup_join(skewed_df, lookup_df, ["key"]).select(F.spark_partition_id())
        )
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) <= 3000


def test_shuffle_join_matches_int_and_bigint_keys(spark):
    df = spark.range(0, 80, 1, 8).select(F.lit(7).alias("key"))
    lookup_df = make_df(spark, "key bigint, label string", [(7, "x"), (2**40, "y")])
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert collect_multiset(lookup_join(df, lookup_df, ["key"])) == {(7, "x"): 80}


def test_chained_lookups_scan_large_side_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(1000).mapInArrow(count_rows, "id bigint")
    lookup_a, lookup_b = (spark.range(10).withColumn(name, F.lit(1)) for name in "ab")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert (
            len(
                lookup_join(
                    lookup_join(df, lookup_a, ["id"]), lookup_b, ["id"]
                ).collect()
            )
            == 1000
        )
    assert rows_read.value == 1000
