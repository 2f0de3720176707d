"""Outlier masking and imputation of panel columns using each entity's other rows. Rows are never dropped."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_add, when

from panelmend.operators.folds import COUNT, FIRST_VALUE, LAST_VALUE, Fold
from panelmend.operators.outliers import (
    FallbackScales,
    MadRule,
    RatioRule,
    with_fallback_scales,
)
from panelmend.operators.panel import Panel
from panelmend.operators.slices import POSITION_COLUMN
from panelmend.operators.statistics import Stat, Statistic


@dataclass(frozen=True)
class RepairRule:
    """Repair steps for one column. They run in the order below, using statistics computed on the original values.

    outliers: set values that violate this rule to null.
    replace_with: overwrite every value with this statistic, where it is non-null for the entity.
    fill_with: impute nulls with this statistic.
    fill_from_neighbours: forward-fill nulls, then backfill any that remain.
    counter: rebuild the column as a sequence that increments by one per row, anchored at the first row with its minimum.
    """

    outliers: MadRule | RatioRule | None = None
    replace_with: Stat | None = None
    fill_with: Stat | None = None
    fill_from_neighbours: bool = False
    counter: bool = False

    @property
    def follows_order(self) -> bool:
        return self.fill_from_neighbours or self.counter

    @property
    def refills(self) -> bool:
        return bool(self.replace_with or self.fill_with or self.follows_order)

    def statistics(self, column: str) -> list[Statistic]:
        kinds = [
            self.replace_with,
            self.fill_with,
            *((Stat.MIN, Stat.PLACE_OF_MIN) if self.counter else ()),
        ]
        outlier_stats = [self.outliers.statistic(column)] if self.outliers else []
        return outlier_stats + [kind.of(column) for kind in kinds if kind]


def repair(
    panel: Panel,
    rules: Mapping[str, RepairRule],
    scope: Sequence[str] = (),
    fallbacks: FallbackScales | None = None,
) -> Panel:
    """Apply each column's repair rule. All columns share one pass for statistics and one for ordered aggregates.

    On rows with a null entity key, imputed columns are set to null because there is no history to validate them.
    `scope` and `fallbacks` are passed to `with_fallback_scales`.
    """
    columns = panel.columns
    has_entity = panel.has_entity
    panel = panel.with_statistics(
        statistic
        for column, rule in rules.items()
        for statistic in rule.statistics(column)
    )
    mad_columns = [
        column for column, rule in rules.items() if isinstance(rule.outliers, MadRule)
    ]
    panel = with_fallback_scales(panel, mad_columns, scope, fallbacks)
    panel = panel.with_columns(_apply_statistics(rules, has_entity))

    folds: dict[str, Fold] = {}
    imputed_columns: dict[str, Column] = {}
    for column, rule in rules.items():
        if rule.refills:
            fill_fn = (
                _counter_fill
                if rule.counter
                else _neighbour_fill if rule.fill_from_neighbours else _no_fill
            )
            required_folds, value = fill_fn(column)
            folds |= required_folds
            imputed_columns[column] = when(has_entity, value)
    return panel.with_folds(folds).with_columns(imputed_columns).select(columns)


def fill_forward(panel: Panel, columns: Sequence[str]) -> Panel:
    """Forward-fill nulls with the entity's last non-null value. Later values are never used."""
    folds = {
        column: LAST_VALUE.so_far(when(panel.has_entity, col(column)))
        for column in columns
    }
    return panel.with_folds(folds)


def _apply_statistics(
    rules: Mapping[str, RepairRule], has_entity: Column
) -> dict[str, Column]:
    updates: dict[str, Column] = {}

    def current_value(column: str) -> Column:
        return updates[column] if column in updates else col(column)

    for column, rule in rules.items():
        if rule.outliers:
            is_outlier = has_entity & rule.outliers.is_outlier(column)
            for masked_column in (column, *rule.outliers.also_blank):
                updates[masked_column] = when(is_outlier, None).otherwise(
                    current_value(masked_column)
                )
    for column, rule in rules.items():
        if rule.replace_with:
            updates[column] = coalesce(
                rule.replace_with.of(column).value, current_value(column)
            )
        if rule.fill_with:
            updates[column] = coalesce(
                current_value(column), rule.fill_with.of(column).value
            )
    return updates


def _no_fill(column: str) -> tuple[dict[str, Fold], Column]:
    return {}, col(column)


def _neighbour_fill(column: str) -> tuple[dict[str, Fold], Column]:
    # Only leading nulls remain after a forward fill, so backfilling needs just the entity's first non-null value.
    value = col(column)
    folds = {
        f"_last_{column}": LAST_VALUE.so_far(value),
        f"_first_{column}": FIRST_VALUE.overall(value),
    }
    return folds, coalesce(*folds)


def _counter_fill(column: str) -> tuple[dict[str, Fold], Column]:
    row_number_col = "_position"
    anchor_col = f"_anchor_{column}"
    up_to_anchor = when(col(POSITION_COLUMN) <= Stat.PLACE_OF_MIN.of(column).value, 1)
    folds = {
        row_number_col: COUNT.so_far(lit(1)),
        anchor_col: COUNT.overall(up_to_anchor),
    }
    return folds, try_add(
        Stat.MIN.of(column).value, col(row_number_col) - col(anchor_col)
    )
