"""Data profiling: per-column statistics and per-entity modes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
)

from panelmend.functions.literals import create_literal_df
from panelmend.operators.panel import Panel, all_not_null
from panelmend.operators.statistics import Stat
from panelmend.sources.scratch import stage

_VALUE_TYPES = ("bigint", "double", "string")

# These sketch sizes give a standard error below 1% for distinct counts and a rank error below 0.05% for quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 8_192
_SKETCH_BRANCHES = 1_024


def quality_profile(raw_df: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """Compute exact null, invalid, valid and distinct counts and the numeric range of each field.

    A value is invalid if it is non-null but parses to null. Values are pre-aggregated before the shuffle, and grouping
    by value distributes even a column of unique IDs evenly.
    """
    long_df = _unpivot_cells(raw_df, parsers)
    counts_df = long_df.groupBy(long_df.columns).count()
    numeric_value = coalesce("double", "bigint")
    was_null = col("was_null")
    is_valid = numeric_value.isNotNull() | col("string").isNotNull()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    profile_df = counts_df.groupBy("field").agg(
        count_where(was_null).alias("n_null"),
        count_where(~was_null & ~is_valid).alias("n_invalid"),
        count_where(is_valid).alias("n_valid"),
        count_if(is_valid).alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    return _add_missing_fields(
        profile_df, list(parsers), ["n_null", "n_invalid", "n_valid", "n_distinct"]
    )


def approximate_profile(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute each column's exact non-null count, approximate distinct count and approximate named quantiles.

    Fixed-size sketches are built in one pass without shuffling any rows. They are merged in two stages so that no
    single task receives a sketch from every input partition.
    """
    numeric_fields = [field for field, dtype in df.dtypes if dtype != "string"]

    def build_sketches(field: str) -> Column:
        value = col(field)
        value_hash = when(value.isNotNull(), xxhash64(value))
        quantile_sketch = kll_sketch_agg_double(
            value.cast("double"), _QUANTILE_SKETCH_SIZE
        )
        return struct(
            lit(field).alias("field"),
            count(value).alias("n_values"),
            hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS).alias("identities"),
            (
                quantile_sketch if field in numeric_fields else lit(None).cast("binary")
            ).alias("ranks"),
        )

    buckets = df.withColumn("_branch", spark_partition_id() % _SKETCH_BRANCHES).groupBy(
        "_branch"
    )
    merged_df = (
        buckets.agg(array(*map(build_sketches, df.columns)).alias("sketches"))
        .select(inline("sketches"))
        .groupBy("field")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("identities")).alias("n_distinct"),
            kll_merge_agg_double("ranks", _QUANTILE_SKETCH_SIZE).alias("ranks"),
        )
    )
    has_numeric_values = col("field").isin(numeric_fields) & (col("n_values") > 0)
    estimates = {
        name: when(
            has_numeric_values,
            kll_sketch_get_quantile_double("ranks", lit(probability)),
        )
        for name, probability in quantiles.items()
    }
    return _add_missing_fields(
        merged_df.withColumns(estimates).drop("ranks"),
        df.columns,
        ["n_values", "n_distinct"],
    )


def entity_modes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return all modes per entity and field, including ties, with mode_value, n, n_modes and is_smallest."""
    long_df = df.unpivot(list(keys), list(columns), "field", "mode_value").filter(
        all_not_null([*keys, "mode_value"])
    )
    counts_df = stage(
        long_df.groupBy(*keys, "field", "mode_value").agg(count("*").alias("n")),
        "value-counts",
    )
    max_count = Stat.MAX.of("n")
    n_modes = Stat.COUNT.of("mode_value")
    min_mode = Stat.MIN.of("mode_value")
    modes = (
        Panel.of(counts_df, [*keys, "field"], ["mode_value"], ordered=False)
        .with_statistics([max_count])
        .map_rows(lambda values_df: values_df.filter(col("n") == max_count.value))
        .with_statistics([n_modes, min_mode])
    )
    is_smallest = col("mode_value") == min_mode.value
    return modes.rows().select(
        *counts_df.columns,
        n_modes.value.alias("n_modes"),
        is_smallest.alias("is_smallest"),
    )


def _add_missing_fields(
    profile_df: DataFrame, fields: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a zero-count row for each field missing from the profile, as happens when the input table is empty."""
    fields_df = create_literal_df(
        profile_df.sparkSession, [{"field": field} for field in fields], "field string"
    )
    return fields_df.join(broadcast(profile_df), "field", "left").fillna(
        0, list(count_columns)
    )


def _unpivot_cells(raw_df: DataFrame, parsers: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per cell, with `field`, `was_null` and the parsed value in the column named after its type."""
    parsed_df = raw_df.select(
        *(parser.alias(field) for field, parser in parsers.items()),
        *(isnull(field).alias(f"_null_{field}") for field in parsers),
    )
    dtypes = dict(parsed_df.dtypes)
    typed_nulls = {dtype: lit(None).cast(dtype) for dtype in _VALUE_TYPES}
    stack_args = []
    for field in parsers:
        stack_args += [
            lit(field),
            f"_null_{field}",
            *(typed_nulls | {dtypes[field]: col(field)}).values(),
        ]
    return parsed_df.select(stack(lit(len(parsers)), *stack_args)).toDF(
        "field", "was_null", *_VALUE_TYPES
    )
