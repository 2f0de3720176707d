"""Panel data (ordered observations per entity) with per-entity operations that scale to any entity size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, when, xxhash64

from panelmend.operators.folds import Fold
from panelmend.operators.skew import group_limit, collect_group_sizes, task_count
from panelmend.operators.sliced_groups import SlicedGroups
from panelmend.operators.slices import (
    PARTITION_COLUMN,
    POSITION_COLUMN,
    range_partition,
)
from panelmend.operators.statistics import Stat, Statistic
from panelmend.operators.whole_groups import WholeGroups

Groups = WholeGroups | SlicedGroups


@dataclass(frozen=True)
class Panel:
    """Rows grouped by entity and split between two execution strategies (`sides`) that give the same results.

    Entities within the group limit are shuffled once and processed with window functions. Any larger (heavy) entities
    are split into ordered slices across multiple tasks. Rows with a null key belong to no entity and are distributed
    evenly across tasks. Statistics and folds are undefined for those rows; use `has_entity` to exclude them.
    """

    keys: tuple[str, ...]
    sides: tuple[tuple[Groups, DataFrame], ...]
    is_ordered: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        columns: Sequence[str | Column] | None = None,
        *,
        ordered: bool = True,
    ) -> "Panel":
        """Group `df` by `keys`. This triggers a Spark job to count the rows per key.

        `order_by` sorts ascending with nulls first and must be unique within an entity. `columns` are selected in
        addition to the keys and default to all columns. They are evaluated after the rows are evenly distributed, so
        put expensive parsing expressions here.

        With `ordered=False`, folds are not supported, but the rows of heavy entities are never shuffled.
        """
        spark, keys = df.sparkSession, tuple(keys)
        columns = df.columns if columns is None else [*keys, *columns]
        df = df.select(
            "*",
            (
                struct(*order_by).alias(POSITION_COLUMN)
                if len(order_by) > 1
                else _to_column(order_by[0]).alias(POSITION_COLUMN)
            ),
        )
        entity_hash = when(all_not_null(keys), xxhash64(*keys)).otherwise(
            xxhash64(*keys, POSITION_COLUMN)
        )
        group_sizes = collect_group_sizes(df, entity_hash)

        sides = [
            (
                WholeGroups(keys),
                group_sizes.deal_light_groups(df, PARTITION_COLUMN).select(
                    *columns, PARTITION_COLUMN, POSITION_COLUMN
                ),
            )
        ]
        if group_sizes.heavy:
            n_slices = task_count(spark, group_sizes.n_heavy_rows, group_limit(spark))
            heavy_df = df.filter(group_sizes.is_heavy)
            if ordered:
                heavy_df = range_partition(
                    heavy_df,
                    [*keys, POSITION_COLUMN],
                    group_sizes.n_heavy_rows,
                    n_slices,
                    columns,
                )
            else:
                heavy_df = heavy_df.select(
                    *columns,
                    pmod(F.hash(POSITION_COLUMN), n_slices).alias(PARTITION_COLUMN),
                    POSITION_COLUMN,
                )
            sides.append((SlicedGroups(keys, n_slices), heavy_df))
        return cls(keys, tuple(sides), ordered)

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.sides[0][1].columns
            if name not in (PARTITION_COLUMN, POSITION_COLUMN)
        ]

    @property
    def has_entity(self) -> Column:
        return all_not_null(self.keys)

    def map_rows(self, transform: Callable[[DataFrame], DataFrame]) -> "Panel":
        """Apply a row-wise transformation, which must preserve the key and helper columns."""
        return self._each_side(lambda _, df: transform(df))

    def with_columns(self, columns: Mapping[str, Column]) -> "Panel":
        return (
            self.map_rows(lambda df: df.withColumns(dict(columns))) if columns else self
        )

    def select(self, columns: Iterable[str]) -> "Panel":
        """Select the given columns and the keys."""
        selected_columns = list(
            dict.fromkeys([*columns, *self.keys, PARTITION_COLUMN, POSITION_COLUMN])
        )
        return self.map_rows(lambda df: df.select(selected_columns))

    def with_statistics(self, statistics: Iterable[Statistic]) -> "Panel":
        """Add each per-entity statistic as a column. Statistics requested together share passes over the data."""
        required = list(statistics)
        required += [
            Stat.MEDIAN.of(statistic.column)
            for statistic in required
            if statistic.kind is Stat.MAD
        ]
        required = list(dict.fromkeys(required))
        return (
            self._each_side(lambda groups, df: groups.with_statistics(df, required))
            if required
            else self
        )

    def with_smallest_mode_within(self, column: str, within: str) -> "Panel":
        """Overwrite `column` with its smallest mode per entity and `within` value, or null if `within` is null."""
        masked_panel = self.with_columns(
            {column: when(col(within).isNotNull(), col(column))}
        )
        return masked_panel._each_side(
            lambda groups, df: groups.with_smallest_mode_within(df, column, within)
        )

    def with_folds(self, folds: Mapping[str, Fold]) -> "Panel":
        """Add aggregates computed over each entity's ordered rows."""
        if folds and not self.is_ordered:
            raise ValueError(
                "Folds, fills from neighbours and counters need an ordered panel"
            )
        return (
            self._each_side(lambda groups, df: groups.with_folds(df, folds))
            if folds
            else self
        )

    def rows(self) -> DataFrame:
        common_columns = [
            name
            for name in self.columns
            if all(name in df.columns for _, df in self.sides)
        ]
        return reduce(
            DataFrame.union, (df.select(common_columns) for _, df in self.sides)
        )

    def per_entity(self, *aggregates: Column) -> DataFrame:
        """Return one row per entity with its keys and `aggregates`, which must support map-side partial aggregation."""
        summary_dfs = (
            groups.grouped(df.filter(self.has_entity)).agg(*aggregates)
            for groups, df in self.sides
        )
        return reduce(
            DataFrame.unionByName,
            (summary_df.drop(PARTITION_COLUMN) for summary_df in summary_dfs),
        )

    def _each_side(
        self, transform: Callable[[Groups, DataFrame], DataFrame]
    ) -> "Panel":
        return replace(
            self,
            sides=tuple((groups, transform(groups, df)) for groups, df in self.sides),
        )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order each column ascending with nulls last."""
    return [
        sort_expr for name in columns for sort_expr in (col(name).isNull(), col(name))
    ]


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
