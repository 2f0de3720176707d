import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct, xxhash64

from panelmend.operators import skew
from panelmend.operators.slices import with_row_numbers
from tests.helpers import (
    force_large_table_paths,
    assert_same_rows,
    get_physical_plan,
    settings,
)


@pytest.fixture
def facts(spark):
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")


def test_collect_group_sizes_detects_heavy_groups(spark, facts):
    with force_large_table_paths(spark, 100):
        group_sizes = skew.collect_group_sizes(facts, xxhash64("key"))
    assert (group_sizes.n_light_rows, group_sizes.n_heavy_rows) == (300, 600)
    assert_same_rows(
        facts.filter(group_sizes.is_heavy).select("key").distinct(), [(0,), (None,)]
    )


def test_collect_group_sizes_keeps_largest_groups_when_too_many_are_heavy(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_GROUPS", 3)
    df = spark.range(100).selectExpr("int(sqrt(id)) AS key")
    with force_large_table_paths(spark, 2):
        group_sizes = skew.collect_group_sizes(df, xxhash64("key"))
    heavy_keys = {row.key for row in df.filter(group_sizes.is_heavy).collect()}
    assert {7, 8, 9} <= heavy_keys <= {6, 7, 8, 9}
    assert group_sizes.n_light_rows + group_sizes.n_heavy_rows == 100


def test_large_light_group_gets_dedicated_partition(spark):
    df = spark.range(40_000).selectExpr("if(id % 5 = 0, 0, id) AS key")
    repartitioned_df = skew.collect_group_sizes(df, xxhash64("key")).deal_light_groups(
        df, "part"
    )
    partition_stats = (
        repartitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("key"))
        .collect()
    )
    assert min(partition_stats) == (0, 8_000, 0)
    assert (
        sum(n for _, n, _ in partition_stats) == 40_000
        and max(n for _, n, _ in partition_stats) < 11_500
    )


def test_collect_group_sizes_handles_empty_input(facts):
    group_sizes = skew.collect_group_sizes(facts.filter("id < 0"), xxhash64("key"))
    assert (group_sizes.n_light_rows, group_sizes.n_heavy_rows) == (0, 0)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, facts, table, how):
    with force_large_table_paths(spark, 100):
        assert_same_rows(
            skew.join_lookup(facts, table, ["key"], how), facts.join(table, "key", how)
        )


def test_join_lookup_avoids_shuffle_for_small_fact_table_and_unknown_lookup_size(
    spark, facts, table
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = skew.join_lookup(facts, table, ["key"])
        assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, facts.join(table, "key", "left"))


def test_lookup_table_is_broadcast_only_within_limit(spark, facts, table):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_lookup(facts, table, ["key"], weight=450)
    )
    with force_large_table_paths(spark, 1_000):
        assert "Broadcast" not in get_physical_plan(
            skew.join_lookup(facts, table, ["key"], weight=450)
        )


def test_long_strings_count_toward_broadcast_limit(spark):
    short_text_df, long_text_df = (
        spark.range(100).select("id", struct(lit("x" * n).alias("text")))
        for n in (10, 1_000)
    )
    assert (
        skew.compute_weight(short_text_df),
        skew.compute_weight(long_text_df),
        skew.compute_weight(short_text_df.limit(0)),
    ) == (100, 800, 0)
    with settings(
        spark,
        {skew.BROADCAST_LIMIT_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert "Broadcast" in get_physical_plan(
            skew.join_lookup(spark.range(100), short_text_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            skew.join_lookup(spark.range(100), long_text_df, ["id"])
        )


def test_aqe_splits_skewed_join_with_aggregate(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    size_thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    aqe_conf = {
        f"spark.sql.adaptive.{name}": value for name, value in size_thresholds.items()
    }
    with force_large_table_paths(spark), settings(
        spark, {**aqe_conf, "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2}
    ):
        joined_df = df.join(
            skew.prepare_for_skew_join(df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_row_numbers_are_consecutive_across_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df, n_rows = with_row_numbers(
            spark.range(500).repartition(3), [col("id") * -1], "number"
        )
    assert n_rows == 500
    assert_same_rows(numbered_df, [(499 - number, number) for number in range(500)])
