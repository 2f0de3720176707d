"""Exact medians and modes for groups of any size.

Spark's built-in `median` and `mode` collect a group's distinct values in a single task. This module first computes
value counts for all columns in one pass, then uses a quantile sketch to split each column's distinct values into slices
that fit in a task. Cumulative slice counts identify the slices containing the median. Values outside those slices are
clamped to their bounds, which preserves the median and leaves few enough distinct values for an exact aggregate.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    percentile,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from panelmend.functions.literals import constant
from panelmend.functions.numbers import mean_without_overflow
from panelmend.operators.skew import group_limit
from panelmend.operators.slices import PARTITION_COLUMN, with_slice_numbers
from panelmend.operators.statistics import MERGEABLE_AGGREGATES, Stat, Statistic
from panelmend.sources.scratch import stage

_FIELD = "_field"
_KIND = "_kind"
_NUMBER = "_number"
_COUNT = "_count"
_CUTS = "_cuts"
_RESULT = "_result"

_CENTRAL_STATISTICS = (Stat.MEDIAN, Stat.MEDIAN_OF_MODES, Stat.MEAN_OF_MODES)


def compute_large_group_statistics(
    df: DataFrame, keys: Sequence[str], statistics: Sequence[Statistic], n_slices: int
) -> DataFrame:
    """Return one row per group with a column per statistic. One row per group must be small enough to broadcast."""
    result_dfs = []
    if mergeable_aggs := [
        MERGEABLE_AGGREGATES[s.kind](s.column).alias(s.name)
        for s in statistics
        if s.kind in MERGEABLE_AGGREGATES
    ]:
        result_dfs.append(df.groupBy(*keys).agg(*mergeable_aggs))
    if histogram_stats := [
        statistic
        for statistic in statistics
        if statistic.kind not in MERGEABLE_AGGREGATES
    ]:
        result_dfs.extend(_Histogram(df, keys, histogram_stats, n_slices).results())
    sparse_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )
    return sparse_df.groupBy(*keys).agg(
        *(F.max(s.name).alias(s.name) for s in statistics)
    )


class _Histogram:
    """Value counts per *series*, where a series is one column of one group."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        statistics: Sequence[Statistic],
        n_slices: int,
    ):
        self._keys = list(keys)
        self._series = [*keys, _FIELD]
        self._statistics = statistics
        self._n_slices = n_slices
        self._columns = list(
            dict.fromkeys(statistic.column for statistic in statistics)
        )
        # Each value is stored in a struct with one field (slot) per data type; only the matching field is populated.
        dtypes = {column: df.schema[column].dataType for column in self._columns}
        slots = {dtype: f"_value_{i}" for i, dtype in enumerate(dtypes.values())}
        self._slot_of = {column: slots[dtype] for column, dtype in dtypes.items()}

        def to_struct(column: str) -> Column:
            values = (
                col(column) if dtype == dtypes[column] else lit(None).cast(dtype)
                for dtype in slots
            )
            return struct(
                *(value.alias(slot) for value, slot in zip(values, slots.values()))
            )

        long_df = df.select(
            *keys,
            posexplode(array(*map(to_struct, self._columns))).alias(_FIELD, "_cell"),
        )
        non_null_df = long_df.select(*self._series, "_cell.*").dropna(
            "all", subset=list(slots.values())
        )
        counts_df = stage(
            non_null_df.groupBy(*non_null_df.columns).agg(count("*").alias(_COUNT)),
            "value-counts",
        )
        numeric_cols = (
            col(slot).cast("double")
            for dtype, slot in slots.items()
            if isinstance(dtype, NumericType)
        )
        self._counts = counts_df.withColumn(
            _NUMBER, coalesce(*numeric_cols, lit(None).cast("double"))
        )

    def results(self) -> Iterator[DataFrame]:
        """Yield DataFrames that each contain the keys and a subset of the statistics."""
        summary_df = stage(self._summary(), "series")
        modes = {
            s: col("_smallest")[self._slot_of[s.column]]
            for s in self._wanted(Stat.SMALLEST_MODE)
        }
        modes |= {
            s: col("_only")[self._slot_of[s.column]]
            for s in self._wanted(Stat.ONLY_MODE)
        }
        yield self._named(summary_df, modes)
        if not self._wanted(*_CENTRAL_STATISTICS):
            return

        counts_df = self._counts.join(
            broadcast(summary_df.select(*self._series, "_top_count", _CUTS)),
            self._series,
        )
        centres_df = stage(self._centres(counts_df), "centres")
        centres = {
            s: when(col(_KIND) == s.kind.value, col(_RESULT))
            for s in self._wanted(*_CENTRAL_STATISTICS)
        }
        yield self._named(centres_df, centres)
        if mad_stats := self._wanted(Stat.MAD):
            medians_df = centres_df.filter(
                self._belongs_to(*mad_stats) & (col(_KIND) == Stat.MEDIAN.value)
            )
            # Deviations between two adjacent boundaries come from at most one slice on each side of the median.
            boundaries = sort_array(
                transform(_CUTS, lambda boundary: F.abs(boundary - col(_RESULT)))
            )
            joined_df = self._counts.join(
                broadcast(medians_df.withColumn(_CUTS, boundaries)), self._series
            )
            deviations_df = self._clamped(
                joined_df.withColumn(_NUMBER, F.abs(col(_NUMBER) - col(_RESULT)))
            )
            mads_df = deviations_df.groupBy(*self._series).agg(_median().alias(_RESULT))
            yield self._named(mads_df, dict.fromkeys(mad_stats, col(_RESULT)))

    def _summary(self) -> DataFrame:
        """Compute the modes, mode frequency and slice boundaries of each series.

        The series of one column have about `n_slices` boundaries in total.
        """
        value = struct(*dict.fromkeys(self._slot_of.values()))
        min_mode = min_by(value, struct(-col(_COUNT), value))
        max_mode = max_by(value, struct(_COUNT, value))
        quantiles = constant(
            [i / self._n_slices for i in range(1, self._n_slices)], "array<double>"
        )
        summary_df = self._counts.groupBy(*self._series).agg(
            min_mode.alias("_smallest"),
            when(min_mode == max_mode, min_mode).alias("_only"),
            F.max(_COUNT).alias("_top_count"),
            percentile_approx(_NUMBER, quantiles, 10 * self._n_slices).alias(_CUTS),
            ceil(
                self._n_slices * group_limit(self._counts.sparkSession) / 2 / count("*")
            ).alias("_stride"),
        )
        return summary_df.withColumn(
            _CUTS, F.filter(_CUTS, lambda _, i: (i + 1) % col("_stride") == 0)
        )

    def _centres(self, counts_df: DataFrame) -> DataFrame:
        """Compute each central statistic per series. Modes all have the same count, so weighting has no effect."""
        is_mode = col(_COUNT) == col("_top_count")
        kinds = (
            when(
                self._belongs_to(*self._wanted(kind))
                & (is_mode | lit(kind is Stat.MEDIAN)),
                kind.value,
            )
            for kind in _CENTRAL_STATISTICS
        )
        exploded_df = counts_df.withColumn(_KIND, explode(array(*kinds))).filter(
            col(_KIND).isNotNull()
        )
        is_mean = col(_KIND) == Stat.MEAN_OF_MODES.value
        exploded_df = self._clamped(
            exploded_df.withColumn("_mode", when(is_mean, col(_NUMBER)))
        )
        result = when(is_mean, mean_without_overflow(col("_mode"), avg)).otherwise(
            _median()
        )
        return exploded_df.groupBy(*self._series, _KIND).agg(
            result.alias(_RESULT), first(_CUTS).alias(_CUTS)
        )

    def _clamped(self, counts_df: DataFrame) -> DataFrame:
        """Clamp values to the bounds of the slices containing the one or two middle values per series and kind."""
        group_keys = [*self._series, _KIND]
        sliced_df = with_slice_numbers(
            counts_df, col(_NUMBER), col(_CUTS), self._n_slices
        )
        slices_df = sliced_df.groupBy(*group_keys, PARTITION_COLUMN).agg(
            F.sum(_COUNT).alias(_COUNT),
            F.min(_NUMBER).alias("_lowest"),
            F.max(_NUMBER).alias("_highest"),
        )
        window = Window.partitionBy(*group_keys)
        cumulative = F.sum(_COUNT).over(window.orderBy(PARTITION_COLUMN))
        total = F.sum(_COUNT).over(window)
        slices_df = slices_df.withColumn(
            "_is_middle", total.between(2 * (cumulative - col(_COUNT)), 2 * cumulative)
        )
        median_slices = slices_df.filter("_is_middle").groupBy(*group_keys)
        bounds_df = median_slices.agg(
            F.min("_lowest").alias("_lowest"), F.max("_highest").alias("_highest")
        )
        clamped = least(greatest(_NUMBER, "_lowest"), "_highest")
        return counts_df.join(broadcast(bounds_df), group_keys).withColumn(
            _NUMBER, clamped
        )

    def _wanted(self, *kinds: Stat) -> list[Statistic]:
        return [statistic for statistic in self._statistics if statistic.kind in kinds]

    def _named(
        self, series_df: DataFrame, values: dict[Statistic, Column]
    ) -> DataFrame:
        stat_columns = (
            when(self._belongs_to(s), value).alias(s.name)
            for s, value in values.items()
        )
        return series_df.select(*self._keys, *stat_columns)

    def _belongs_to(self, *statistics: Statistic) -> Column:
        return col(_FIELD).isin(
            [self._columns.index(statistic.column) for statistic in statistics]
        )


def _median() -> Column:
    return percentile(_NUMBER, 0.5, col(_COUNT))
