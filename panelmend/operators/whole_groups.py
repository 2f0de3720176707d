"""Panel operations for entities that each fit in one task, using window functions over a single shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, median, when

from panelmend.functions.numbers import mean_without_overflow
from panelmend.operators.folds import Fold
from panelmend.operators.slices import PARTITION_COLUMN, POSITION_COLUMN
from panelmend.operators.statistics import MERGEABLE_AGGREGATES, Stat, Statistic


@dataclass(frozen=True)
class WholeGroups:
    """Shuffle-free operations on rows already partitioned by PARTITION_COLUMN, which is constant within an entity."""

    keys: tuple[str, ...]

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.groupBy(PARTITION_COLUMN, *self.keys)

    def with_statistics(
        self, df: DataFrame, statistics: Sequence[Statistic]
    ) -> DataFrame:
        entity_window = self._window()
        # Three layers of columns, each depending on the previous one. Spark evaluates a layer's windows in one pass.
        occurrences: dict[str, Column] = {}
        base_stats: dict[str, Column] = {}
        derived_stats: dict[str, Column] = {}
        for statistic in statistics:
            column, name = statistic.column, statistic.name
            match statistic.kind:
                case Stat.MEDIAN:
                    base_stats[name] = median(column).over(entity_window)
                case Stat.MAD:
                    derived_stats[name] = median(
                        F.abs(col(column) - Stat.MEDIAN.of(column).value)
                    ).over(entity_window)
                case Stat.SMALLEST_MODE:
                    base_stats[name] = F.mode(column, deterministic=True).over(
                        entity_window
                    )
                case Stat.ONLY_MODE:
                    base_stats[name] = F.mode(column, deterministic=True).over(
                        entity_window
                    )
                    base_stats[f"{name}_largest"] = expr(
                        f"mode() WITHIN GROUP (ORDER BY `{column}` DESC)"
                    ).over(entity_window)
                    derived_stats[name] = when(
                        col(name) == col(f"{name}_largest"), col(name)
                    )
                case Stat.MEAN_OF_MODES | Stat.MEDIAN_OF_MODES:
                    # Number the occurrences of each value, so exactly one row per mode has the highest number.
                    occurrence_column = f"_repeat_{column}"
                    max_occurrence_column = f"_top_repeat_{column}"
                    row_number = F.row_number().over(
                        self._window(column).orderBy(column)
                    )
                    occurrences[occurrence_column] = when(
                        col(column).isNotNull(), row_number
                    )
                    base_stats[max_occurrence_column] = F.max(occurrence_column).over(
                        entity_window
                    )
                    mode = when(
                        col(occurrence_column) == col(max_occurrence_column),
                        col(column),
                    )
                    if statistic.kind is Stat.MEAN_OF_MODES:
                        derived_stats[name] = mean_without_overflow(
                            mode, lambda value: avg(value).over(entity_window)
                        )
                    else:
                        derived_stats[name] = median(mode).over(entity_window)
                case kind:
                    base_stats[name] = MERGEABLE_AGGREGATES[kind](column).over(
                        entity_window
                    )
        # Also sorting by POSITION_COLUMN is almost free here, and avoids another sort in later folds.
        sorted_df = df.withColumns(occurrences).sortWithinPartitions(
            PARTITION_COLUMN, *self.keys, POSITION_COLUMN
        )
        return sorted_df.withColumns(base_stats).withColumns(derived_stats)

    def with_smallest_mode_within(
        self, df: DataFrame, column: str, within: str
    ) -> DataFrame:
        return df.withColumn(
            column, F.mode(column, deterministic=True).over(self._window(within))
        )

    def with_folds(self, df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
        ordered_window = self._window().orderBy(POSITION_COLUMN)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # With a row frame, Spark would compile and buffer each `first` separately; a range frame needs only one pass.
        full_window = ordered_window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: fold.kind.over_rows(fold.value).over(
                    running_window if fold.is_running else full_window
                )
                for name, fold in folds.items()
            }
        )

    def _window(self, *within: str) -> WindowSpec:
        return Window.partitionBy(PARTITION_COLUMN, *self.keys, *within)
