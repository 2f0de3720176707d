"""Panel operations for entities too large for one task, each split across consecutive range partitions (slices)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import broadcast, col, count, min_by, struct

from panelmend.operators.folds import Fold
from panelmend.operators.histograms import compute_large_group_statistics
from panelmend.operators.skew import broadcast_limit, join_lookup, compute_weight
from panelmend.operators.slices import PARTITION_COLUMN, POSITION_COLUMN
from panelmend.operators.statistics import Statistic
from panelmend.sources.scratch import stage


@dataclass(frozen=True)
class SlicedGroups:
    """Operations on rows sliced by PARTITION_COLUMN. Windows span one slice's rows, or one summary row per slice.

    The entity and slice counts are both capped, so a table with one row for each is safe to broadcast.
    There can be as many subgroups as rows, so per-subgroup tables are checked against the broadcast limit first.
    """

    keys: tuple[str, ...]
    n_slices: int

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.groupBy(*self.keys)

    def with_statistics(
        self, df: DataFrame, statistics: Sequence[Statistic]
    ) -> DataFrame:
        entity_stats_df = stage(
            compute_large_group_statistics(df, self.keys, statistics, self.n_slices),
            "statistics",
        )
        return df.join(broadcast(entity_stats_df), list(self.keys), "left")

    def with_smallest_mode_within(
        self, df: DataFrame, column: str, within: str
    ) -> DataFrame:
        subgroup_keys = [*self.keys, within]
        counts_df = df.groupBy(*subgroup_keys, column).agg(
            (-count(column)).alias("rarity")
        )
        smallest_mode = min_by(column, struct("rarity", column)).alias(column)
        modes_df = stage(counts_df.groupBy(*subgroup_keys).agg(smallest_mode), "modes")
        weight = compute_weight(modes_df)
        joined_df = join_lookup(df.drop(column), modes_df, subgroup_keys, weight=weight)
        # Stage the result of a shuffle join so that later passes do not repeat the shuffle.
        return (
            joined_df
            if weight <= broadcast_limit(df.sparkSession)
            else stage(joined_df, "rows")
        )

    def with_folds(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        """Aggregate each slice, fold the partial aggregates, and carry the preceding slices' result into each slice."""
        carry_columns = {name: f"_carried{name}" for name in folds}
        summaries_df = df.groupBy(*self.keys, PARTITION_COLUMN).agg(
            *(fold.kind.summary(fold.value).alias(name) for name, fold in folds.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(PARTITION_COLUMN)
        preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = summary_window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_df = summaries_df.select(
            *self.keys,
            PARTITION_COLUMN,
            *(
                fold.kind.over_summaries(col(name))
                .over(preceding_window if fold.is_running else full_window)
                .alias(carry_columns[name])
                for name, fold in folds.items()
            ),
        )
        carry_df = stage(carry_df, "carries")
        df = df.repartitionById(self.n_slices, PARTITION_COLUMN).join(
            broadcast(carry_df), [*self.keys, PARTITION_COLUMN], "left"
        )
        slice_window = Window.partitionBy(PARTITION_COLUMN, *self.keys).orderBy(
            POSITION_COLUMN
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        results = {name: col(carry_columns[name]) for name in folds}
        for name, fold in folds.items():
            if fold.is_running:
                results[name] = fold.kind.join(
                    results[name], fold.kind.over_rows(fold.value).over(running_window)
                )
        return df.withColumns(results).drop(*carry_columns.values())
