"""Example-based tests for the repair rules. Each list holds one entity's values in order."""

import math

import pytest

from panelmend.functions.literals import create_literal_df
from panelmend.operators.outliers import (
    MadRule,
    RatioRule,
    with_fallback_scales,
    column_zscore,
)
from panelmend.operators.panel import Panel
from panelmend.operators.repair import RepairRule, fill_forward, repair
from panelmend.operators.statistics import Stat
from tests.helpers import force_large_table_paths, assert_same_rows, create_df

_ = None
NEIGHBOUR_FILL_RULE = RepairRule(fill_from_neighbours=True)
MODE_OR_NEIGHBOUR_FILL_RULE = RepairRule(
    replace_with=Stat.ONLY_MODE, fill_from_neighbours=True
)

EXAMPLES = {
    "threshold_is_strict": (
        RepairRule(MadRule(2, two_sided=True)),
        [1, 2, 3, 4, 100],
        [1, 2, 3, 4, _],
    ),
    "no_spread_blanks_both_sides": (
        RepairRule(MadRule(2, two_sided=True)),
        [5, 5, 5, 6, 4],
        [5, 5, 5, _, _],
    ),
    "one_sided_keeps_low_values": (
        RepairRule(MadRule(80)),
        [5, 5, 5, 6, 4],
        [5, 5, 5, _, 4],
    ),
    "ratio_is_not_a_percentage": (
        RepairRule(RatioRule(500)),
        [10, 10, 10, 5010, 5011],
        [10, 10, 10, 5010, _],
    ),
    "zero_median_blanks_positives": (
        RepairRule(RatioRule(500)),
        [0, 0, 0, 1, -1],
        [0, 0, 0, _, -1],
    ),
    "forward_before_backward": (NEIGHBOUR_FILL_RULE, [_, 1, _, 3, _], [1, 1, 1, 3, 3]),
    "nothing_to_fill_from": (NEIGHBOUR_FILL_RULE, [_, _], [_, _]),
    "median_averages_the_middle": (
        RepairRule(fill_with=Stat.MEDIAN),
        [1, _, 2, 10, 20],
        [1, 6, 2, 10, 20],
    ),
    "median_of_modes": (
        RepairRule(fill_with=Stat.MEDIAN_OF_MODES),
        [1, 1, 4, 4, 9, _],
        [1, 1, 4, 4, 9, 2.5],
    ),
    "mean_of_modes": (
        RepairRule(fill_with=Stat.MEAN_OF_MODES),
        [1, 1, 2, 2, 9, 9, 5, _],
        [1, 1, 2, 2, 9, 9, 5, 4],
    ),
    "no_mode": (RepairRule(fill_with=Stat.MEAN_OF_MODES), [_, _], [_, _]),
    "null_is_never_a_mode": (
        RepairRule(fill_with=Stat.SMALLEST_MODE),
        [1, 0, _, _],
        [1, 0, 0, 0],
    ),
    "mode_overwrites": (
        RepairRule(replace_with=Stat.SMALLEST_MODE),
        [7, 7, 3, 3, 9],
        [3, 3, 3, 3, 3],
    ),
    "median_overwrites": (
        RepairRule(replace_with=Stat.MEDIAN),
        [3, 4, 4000, 3],
        [3.5, 3.5, 3.5, 3.5],
    ),
    "only_mode_overwrites": (MODE_OR_NEIGHBOUR_FILL_RULE, [1, 1, 2, _], [1, 1, 1, 1]),
    "tied_modes_only_fill": (MODE_OR_NEIGHBOUR_FILL_RULE, [_, 2, 1, _], [2, 2, 1, 1]),
    "counter_extends_both_ways": (
        RepairRule(counter=True),
        [_, _, 14, 15, _, 17, _],
        [12, 13, 14, 15, 16, 17, 18],
    ),
    "counter_anchors_on_first_minimum": (
        RepairRule(counter=True),
        [20, 21, 1, 23, 1],
        [-1, 0, 1, 2, 3],
    ),
}


def create_single_entity_panel(spark, values_by_column):
    n_rows = max(map(len, values_by_column.values()))
    rows = [{"entity": 1, "step": step} for step in range(n_rows)]
    for name, values in values_by_column.items():
        for row, value in zip(rows, values):
            row[name] = value
    schema = ", ".join(
        ["entity int, step int", *(f"{name} double" for name in values_by_column)]
    )
    return Panel.of(create_literal_df(spark, rows, schema), ["entity"], ["step"])


def collect_ordered_values(panel, column):
    return [row[0] for row in panel.rows().orderBy("step").select(column).collect()]


@pytest.fixture(scope="module", params=[100, 2], ids=["whole", "sliced"])
def repaired_examples(request, spark):
    with force_large_table_paths(spark, request.param):
        panel = create_single_entity_panel(
            spark, {name: example[1] for name, example in EXAMPLES.items()}
        )
        return (
            repair(panel, {name: example[0] for name, example in EXAMPLES.items()})
            .rows()
            .orderBy("step")
            .collect()
        )


@pytest.mark.parametrize("name", EXAMPLES)
def test_repair_rule_produces_expected_values(repaired_examples, name):
    expected = EXAMPLES[name][2]
    assert [row[name] for row in repaired_examples[: len(expected)]] == expected


@pytest.mark.parametrize(
    ("values", "fallback", "expected"),
    [
        ([1, 2, 3, 4, 100], 2.0, [-2, -1, 0, 1, 97]),
        ([5, 5, _, 5], 0.0, [0, 0, _, 0]),
        ([5, 5, 5, 9], 2.0, [0, 0, 0, 2]),
        ([5, 5, 5, 9, 1], 0.0, [0, 0, 0, math.inf, -math.inf]),
    ],
)
def test_zscores(spark, values, fallback, expected):
    panel = create_single_entity_panel(spark, {"x": values}).with_statistics(
        [Stat.MAD.of("x")]
    )
    assert (
        collect_ordered_values(
            with_fallback_scales(panel, ["x"], known={"x": fallback}),
            column_zscore("x"),
        )
        == expected
    )


def test_forward_fill_does_not_backfill(spark):
    assert collect_ordered_values(
        fill_forward(create_single_entity_panel(spark, {"x": [_, 1, _, 3, _]}), ["x"]),
        "x",
    ) == [_, 1, 1, 3, 3]


@pytest.mark.parametrize(("scope", "kept_in_calm"), [((), 9.0), (("region",), None)])
def test_fallback_scale_uses_other_entities_in_same_scope(spark, scope, kept_in_calm):
    series = {("calm", 1): [5, 5, 9], ("wild", 1): [5, 5, 9], ("wild", 2): [0, 10, 20]}
    rows = [
        {"region": region, "entity": entity, "step": step, "x": x}
        for (region, entity), values in series.items()
        for step, x in enumerate(values)
    ]
    df = create_literal_df(spark, rows, "region string, entity int, step int, x double")
    panel = Panel.of(df, ["region", "entity"], ["step"])
    result_df = (
        repair(panel, {"x": RepairRule(MadRule(2))}, scope)
        .rows()
        .filter("entity = 1 AND step = 2")
    )
    assert_same_rows(
        result_df.select("region", "x"), [("calm", kept_in_calm), ("wild", 9.0)]
    )


def test_null_entity_rows_are_excluded_from_statistics_and_not_imputed(spark):
    series = [(None, 0), (None, 1_000), (None, 1e9), (1, 5), (1, 5), (1, 6)]
    rows = [
        {"entity": entity, "step": step, "masked": x, "filled": x}
        for step, (entity, x) in enumerate(series)
    ]
    df = create_literal_df(
        spark, rows, "entity int, step int, masked double, filled double"
    )
    panel = Panel.of(df, ["entity"], ["step"])
    repaired_panel = repair(
        panel, {"masked": RepairRule(MadRule(2)), "filled": NEIGHBOUR_FILL_RULE}
    )
    assert collect_ordered_values(repaired_panel, "masked") == [0, 1_000, 1e9, 5, 5, _]
    assert collect_ordered_values(repaired_panel, "filled") == [_, _, _, 5, 5, 6]


def test_null_entity_rows_are_not_grouped_on_hash_collision(spark):
    df = create_df(
        spark, [(None, 0, x) for x in (1, 2, 900)], "entity int, step int, x double"
    )
    repaired_panel = repair(
        Panel.of(df, ["entity"], ["step"]), {"x": RepairRule(MadRule(2))}
    )
    assert_same_rows(repaired_panel.rows().select("x"), [(1.0,), (2.0,), (900.0,)])
