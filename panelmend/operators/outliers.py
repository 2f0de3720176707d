"""Outlier detection based on a value's deviation from its entity's median."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, struct, when

from panelmend.functions.numbers import ratio
from panelmend.operators.panel import Panel, all_not_null
from panelmend.operators.skew import join_lookup, compute_weight
from panelmend.operators.statistics import Stat, Statistic
from panelmend.sources.scratch import stage

FallbackScales = Mapping[str, float | None]


@dataclass(frozen=True)
class MadRule:
    """A value is an outlier if its robust z-score (absolute, if `two_sided`) is strictly above the threshold."""

    threshold: float
    two_sided: bool = False
    also_blank: tuple[str, ...] = ()

    def statistic(self, column: str) -> Statistic:
        return Stat.MAD.of(column)

    def is_outlier(self, column: str) -> Column:
        return self.is_broken_by(column_zscore(column))

    def is_broken_by(self, zscore: Column) -> Column:
        return (F.abs(zscore) if self.two_sided else zscore) > self.threshold

    def is_broken_under(self, fallback_scale: float | None, spread: Column) -> Column:
        """Return whether this fallback scale makes any of an entity's values outliers; see `compute_entity_spreads`."""
        min_zscore, max_zscore = (
            robust_zscore(
                spread[bound],
                spread["median_value"],
                spread["mad"],
                lit(fallback_scale),
            )
            for bound in ("lowest", "highest")
        )
        return uses_fallback(spread) & (
            self.is_broken_by(min_zscore) | self.is_broken_by(max_zscore)
        )


@dataclass(frozen=True)
class RatioRule:
    """A value is an outlier if (value - median) / median is strictly above the threshold."""

    threshold: float
    also_blank: tuple[str, ...] = ()

    def statistic(self, column: str) -> Statistic:
        return Stat.MEDIAN.of(column)

    def is_outlier(self, column: str) -> Column:
        median = self.statistic(column).value
        return ratio(col(column) - median, median) > self.threshold


def robust_zscore(
    value: Column, median: Column, mad: Column, fallback_scale: Column
) -> Column:
    """Return (value - median) / MAD, using `fallback_scale` if the MAD is 0. The score is infinite if both are 0."""
    return ratio(value - median, when(mad > 0, mad).otherwise(fallback_scale))


def column_zscore(column: str) -> Column:
    """Return a column's robust z-score. The panel must already have the column's MAD and fallback scale."""
    median = Stat.MEDIAN.of(column).value
    mad = Stat.MAD.of(column).value
    return robust_zscore(col(column), median, mad, col(_fallback_column_name(column)))


def with_fallback_scales(
    panel: Panel,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    known: FallbackScales | None = None,
) -> Panel:
    """Add each column's fallback scale, the maximum MAD across entities. The panel must already have the MADs.

    An entity's MAD is 0, and unusable as a scale, when most of its values are equal, which is common. If `scope`
    (a subset of the panel's keys) is given, scales are computed per scope. Pass precomputed scales as `known` to skip
    the aggregation.
    """
    if not columns:
        return panel
    if known is None:
        mad_to_fallback = {
            Stat.MAD.of(column).name: _fallback_column_name(column)
            for column in columns
        }
        max_mads = (F.max(mad).alias(name) for mad, name in mad_to_fallback.items())
        # Select only the MADs: position statistics differ in type between whole and sliced groups, breaking the union.
        scales_df = (
            panel.select(mad_to_fallback)
            .rows()
            .filter(panel.has_entity)
            .groupBy(*scope)
            .agg(*max_mads)
        )
        if scope:
            scales_df = stage(scales_df, "fallbacks")
            weight = compute_weight(scales_df)
            return panel.map_rows(
                lambda df: join_lookup(df, scales_df, scope, weight=weight)
            )
        known = dict(zip(columns, scales_df.first(), strict=True))
    return panel.with_columns(
        {
            _fallback_column_name(column): lit(known[column]).cast("double")
            for column in columns
        }
    )


def compute_entity_spreads(panel: Panel, columns: Sequence[str]) -> DataFrame:
    """Return one row per entity, with each column as a struct of n_values, median_value, mad, lowest and highest."""
    panel = panel.with_statistics(Stat.MAD.of(column) for column in columns)
    return panel.per_entity(
        *(
            struct(
                count(column).alias("n_values"),
                F.max(Stat.MEDIAN.of(column).name).alias("median_value"),
                F.max(Stat.MAD.of(column).name).alias("mad"),
                F.min(column).alias("lowest"),
                F.max(column).alias("highest"),
            ).alias(column)
            for column in columns
        )
    )


def uses_fallback(spread: Column) -> Column:
    """Return whether an entity with this spread has a z-score that depends on the fallback scale."""
    return (spread["mad"] == 0) & (spread["lowest"] < spread["highest"])


def compute_fallback_scales(
    spreads_df: DataFrame, columns: Sequence[str]
) -> FallbackScales:
    """Compute the fallback scales from the output of `compute_entity_spreads`."""
    return (
        spreads_df.agg(*(F.max(f"{column}.mad").alias(column) for column in columns))
        .first()
        .asDict()
    )


def approximate_spreads(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 0.002
) -> DataFrame:
    """Return n_values, median_value and mad per entity, using mergeable sketches accurate to `rank_error` in rank."""
    accuracy = int(1 / rank_error)
    values_df = stage(
        df.select(*keys, column).filter(all_not_null([*keys, column])), "values"
    )
    medians_df = values_df.groupBy(*keys).agg(
        percentile_approx(column, 0.5, accuracy).alias("median_value")
    )
    abs_deviation = F.abs(col(column) - col("median_value"))
    return (
        join_lookup(values_df, medians_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            F.max("median_value").alias("median_value"),
            percentile_approx(abs_deviation, 0.5, accuracy).alias("mad"),
        )
    )


def _fallback_column_name(column: str) -> str:
    return f"_fallback_{column}"
