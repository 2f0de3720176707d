"""Compare Panel with a plain Python reference, for both light entities (one task) and heavy entities (sliced)."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from panelmend.functions.literals import create_literal_df
from panelmend.operators.folds import COUNT, FIRST_VALUE, MAX_VALUE, LAST_VALUE
from panelmend.operators.panel import Panel, nulls_last
from panelmend.operators.repair import fill_forward
from panelmend.operators.statistics import Stat
from tests.helpers import force_large_table_paths, assert_same_rows, get_physical_plan

GROUP_LIMITS = {"whole": 1_000, "mixed": 30, "sliced": 4}

REFERENCE_STATS = {
    Stat.MIN: min,
    Stat.MAX: max,
    Stat.MEDIAN: statistics.median,
    Stat.MAD: lambda values: statistics.median(
        abs(value - statistics.median(values)) for value in values
    ),
    Stat.SMALLEST_MODE: lambda values: min(statistics.multimode(values)),
    Stat.ONLY_MODE: lambda values: (
        statistics.mode(values) if len(statistics.multimode(values)) == 1 else None
    ),
    Stat.MEAN_OF_MODES: lambda values: statistics.fmean(statistics.multimode(values)),
    Stat.MEDIAN_OF_MODES: lambda values: statistics.median(
        statistics.multimode(values)
    ),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    records = [
        {
            "step": step,
            "entity": rng.choice(
                ["big", "big", "even", f"e{rng.randrange(30)}", f"e{rng.randrange(30)}"]
            ),
            "few": rng.choice([None, -2.0, 0.0, 1.0, 1.5, 40.0]),
            "many": rng.choice([None, rng.random(), rng.random()]),
            "rare": rng.choice([None] * 40 + ["a", "b"]),
        }
        for step in range(300)
    ]
    records += [
        {"step": 300 + step, "entity": "blank", "few": None, "many": None, "rare": None}
        for step in range(40)
    ]
    return rng.sample(records, len(records))


@pytest.fixture(params=GROUP_LIMITS)
def panel(request, spark, rows):
    df = create_literal_df(
        spark, rows, "step bigint, entity string, few double, many double, rare string"
    )
    with force_large_table_paths(spark, GROUP_LIMITS[request.param]):
        yield Panel.of(df, ["entity"], ["step"])


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["step"]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups.values()


def non_null_values(group, column):
    return [row[column] for row in group if row[column] is not None]


def test_statistics_are_exact(panel, rows):
    stats = [kind.of(column) for kind in REFERENCE_STATS for column in ("few", "many")]
    stats += [Stat.SMALLEST_MODE.of("rare"), Stat.ONLY_MODE.of("rare")]
    expected = []
    for group in grouped(rows, "entity"):
        stat_values = [
            (
                REFERENCE_STATS[kind](values)
                if (values := non_null_values(group, column))
                else None
            )
            for kind, column in stats
        ]
        expected += [(row["step"], *stat_values) for row in group]
    assert_same_rows(
        panel.with_statistics(stats)
        .rows()
        .select("step", *(stat.name for stat in stats)),
        expected,
    )


@pytest.mark.parametrize("limit", [1_000, 1])
def test_mean_and_median_of_large_values_do_not_overflow(spark, limit):
    df = create_literal_df(
        spark,
        [{"entity": 1, "x": 1e308}, {"entity": 1, "x": 1.5e308}],
        "entity int, x double",
    )
    stats = [
        kind.of("x") for kind in (Stat.MEAN_OF_MODES, Stat.MEDIAN_OF_MODES, Stat.MEDIAN)
    ]
    with force_large_table_paths(spark, limit):
        panel = Panel.of(df, ["entity"], ["x"]).with_statistics(stats)
        assert_same_rows(
            panel.rows().select(*(stat.name for stat in stats)), [(1.25e308,) * 3] * 2
        )


def test_folds_continue_across_slices(panel, rows):
    rare_col, many_col = col("rare"), col("many")
    folds = {
        "last": LAST_VALUE.so_far(rare_col),
        "first_so_far": FIRST_VALUE.so_far(rare_col),
        "first": FIRST_VALUE.overall(rare_col),
        "seen": COUNT.so_far(many_col),
        "total": COUNT.overall(many_col),
        "peak": MAX_VALUE.so_far(many_col),
    }
    expected = []
    for group in grouped(rows, "entity"):
        first_value = (non_null_values(group, "rare") or [None])[0]
        total_count = len(non_null_values(group, "many"))
        for length, row in enumerate(group, start=1):
            rare_values = non_null_values(group[:length], "rare") or [None]
            many_values = non_null_values(group[:length], "many")
            expected.append(
                (
                    row["step"],
                    rare_values[-1],
                    rare_values[0],
                    first_value,
                    len(many_values),
                    total_count,
                    max(many_values, default=None),
                )
            )
    assert_same_rows(panel.with_folds(folds).rows().select("step", *folds), expected)


def test_modes_within_subgroups(panel, rows):
    expected = []
    for group in grouped(rows, "entity", "few"):
        has_subgroup = group[0]["few"] is not None
        mode = (
            min(statistics.multimode(non_null_values(group, "rare")), default=None)
            if has_subgroup
            else None
        )
        expected += [(row["step"], mode) for row in group]
    assert_same_rows(
        panel.with_smallest_mode_within("rare", within="few")
        .rows()
        .select("step", "rare"),
        expected,
    )


def test_folds_within_subgroups(panel, rows):
    expected = []
    for group in grouped(rows, "entity", "few"):
        has_subgroup = group[0]["few"] is not None
        for length, row in enumerate(group, start=1):
            prefix_values = (
                non_null_values(group[:length], "many") if has_subgroup else []
            )
            expected.append((row["step"], prefix_values[-1] if prefix_values else None))
    subgroup_panel = Panel.of(panel.rows(), ["entity", "few"], ["step"])
    assert_same_rows(
        fill_forward(subgroup_panel, ["many"]).rows().select("step", "many"), expected
    )


def test_per_entity_returns_one_row_per_entity(panel, rows):
    expected = [(group[0]["entity"], len(group)) for group in grouped(rows, "entity")]
    assert_same_rows(panel.per_entity(count("*")), expected)


def test_nulls_last_ordering(spark):
    rows = [{"entity": 1, "day": day} for day in (None, 2, 1)]
    panel = Panel.of(
        create_literal_df(spark, rows, "entity int, day int"),
        ["entity"],
        nulls_last("day"),
    )
    numbered_df = panel.with_folds({"position": COUNT.so_far(lit(1))}).rows()
    assert_same_rows(numbered_df.select("day", "position"), [(1, 1), (2, 2), (None, 3)])


@pytest.mark.parametrize("flood", ["0", "NULL"])
def test_skewed_key_is_split_across_partitions(spark, flood):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {flood}, id div 8) AS entity"
    )
    with force_large_table_paths(spark, 1_000):
        result_df = (
            Panel.of(df, ["entity"], ["id"])
            .with_folds({"seen": COUNT.so_far(col("id"))})
            .rows()
        )
        skewed_df = result_df.withColumn("task", spark_partition_id()).filter(
            "id % 3 = 0 AND seen > 0"
        )
        partition_sizes = [n for _, n in skewed_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) < 3_000


def test_light_entities_are_shuffled_once(spark):
    df = spark.range(8_000).selectExpr(
        "id", "id div 8 AS entity", "double(id % 5) AS x", "id % 2 AS side"
    )
    panel = Panel.of(df, ["entity"], ["id"]).with_smallest_mode_within(
        "x", within="side"
    )
    panel = panel.with_statistics(kind.of("x") for kind in Stat).with_folds(
        {"last": LAST_VALUE.so_far(col("x"))}
    )
    assert get_physical_plan(panel.rows()).count("Exchange") == 1
    assert get_physical_plan(panel.per_entity(F.max("last"))).count("Exchange") == 1


def test_unordered_panel_shuffles_only_light_entities_and_rejects_folds(spark):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 8) AS entity", "double(id % 7) AS x"
    )
    median = Stat.MEDIAN.of("x")
    with force_large_table_paths(spark, 1_000):
        panel = Panel.of(df, ["entity"], ["id"], ordered=False).with_statistics(
            [median]
        )
        assert get_physical_plan(panel.rows()).count("- Exchange") == 1
        assert_same_rows(
            panel.per_entity(F.max(median.value)),
            df.groupBy("entity").agg(F.median("x")),
        )
    with pytest.raises(ValueError, match="need an ordered panel"):
        panel.with_folds({"seen": COUNT.so_far(col("x"))})
