"""One-hot encoding of categorical features and min-max scaling of numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    try_element_at,
    when,
)

from panelmend.functions.literals import constant
from panelmend.operators.skew import broadcast_limit, join_lookup, compute_weight
from panelmend.operators.slices import with_row_numbers

UNKNOWN = "Unknown"
ACTIVE_FEATURES = "active_features"

# Vocabularies up to this weight (estimated size) are inlined in the query plan, which avoids a join and a shuffle.
_MAX_INLINE_WEIGHT = 2_000

Ranges = Mapping[str, Sequence[float | None]]


def category_of(feature: str) -> Column:
    """Return the feature's value, mapping null to the 'Unknown' category."""
    return coalesce(col(feature), lit(UNKNOWN))


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `id_columns`, `feature` and `category`."""
    filled_df = df.select(
        *id_columns, *(category_of(feature).alias(feature) for feature in features)
    )
    return filled_df.unpivot(list(id_columns), list(features), "feature", "category")


@dataclass(frozen=True)
class Vocabulary:
    """A fitted one-hot encoding. `entries` has `size` rows of feature, category, indicator, feature_index and n."""

    features: tuple[str, ...]
    entries: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Vocabulary":
        """Assign an indicator to each observed category, indexed by feature and then in code point order."""
        # Group by feature number to avoid hashing and comparing the feature name for every value.
        long_df = df.select(
            posexplode(array(*map(category_of, features))).alias(
                "feature_no", "category"
            )
        )
        counts_df = long_df.groupBy("feature_no", "category").agg(count("*").alias("n"))
        counts_df = counts_df.withColumn(
            "feature", get(constant(list(features), "array<string>"), "feature_no")
        )
        indexed_df, size = with_row_numbers(
            counts_df, ["feature_no", "category"], "feature_index"
        )
        indicator = concat_ws("_", "feature", "category").alias("indicator")
        entries = indexed_df.select(
            "feature", "category", indicator, col("feature_index").cast("int"), "n"
        )
        return cls(tuple(features), entries, size)

    def index_cells(self, long_df: DataFrame) -> DataFrame:
        """Add `feature_index` by joining on `feature` and `category`. Unseen categories get null."""
        return join_lookup(
            long_df, self._indexes, ["feature", "category"], weight=self._weight
        )

    def encode(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add `active_features`, the sorted indexes of the indicators equal to 1. Unseen categories are ignored."""
        if self._weight <= min(_MAX_INLINE_WEIGHT, broadcast_limit(df.sparkSession)):
            return df.withColumn(ACTIVE_FEATURES, self._inline_indexes)
        indexed_df = self.index_cells(unpivot_categories(df, self.features, keys))
        active_df = indexed_df.groupBy(*keys).agg(
            sort_array(collect_list("feature_index")).alias(ACTIVE_FEATURES)
        )
        return df.join(active_df, list(keys))

    @property
    def _indexes(self) -> DataFrame:
        return self.entries.select("feature", "category", "feature_index")

    @cached_property
    def _weight(self) -> int:
        return compute_weight(self._indexes)

    @cached_property
    def _inline_indexes(self) -> Column:
        indexes: dict[str, dict[str, int]] = {feature: {} for feature in self.features}
        # Spark map lookups are linear scans, so put the most frequent categories first.
        for entry in sorted(self.entries.collect(), key=lambda entry: -entry.n):
            indexes[entry.feature][entry.category] = entry.feature_index
        lookups = (
            try_element_at(
                constant(indexes[name], "map<string, int>"), category_of(name)
            )
            for name in indexes
        )
        # `array_compact` keeps the lookups out of the scan's whole-stage codegen, where they run several times slower.
        return array_compact(array(*lookups))


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Compute the minimum and maximum of each column."""
    if not columns:
        return {}
    bounds = (
        array(F.min(column), F.max(column)).cast("array<double>").alias(column)
        for column in columns
    )
    return df.agg(*bounds).first().asDict()


def min_max_scale(ranges: Ranges) -> dict[str, Column]:
    """Scale each column from its range to [0, 1] without clipping. Constant columns map to 0; nulls stay null."""

    def scale(column: str, min_value: float | None, max_value: float | None) -> Column:
        value = col(column).cast("double")
        if min_value == max_value:
            return when(value.isNotNull(), 0.0)
        # Dividing by 2 is exact and prevents max - min from overflowing.
        return (value / 2 - min_value / 2) / (max_value / 2 - min_value / 2)

    return {column: scale(column, *bounds) for column, bounds in ranges.items()}
