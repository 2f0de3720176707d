"""Range partitioning of an ordered table into consecutive slices, so that order-dependent work can run in parallel."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from panelmend.functions.literals import constant
from panelmend.sources.scratch import stage

# Helper columns: the partition that a row belongs to, and its sort key within that partition.
PARTITION_COLUMN = "_part"
POSITION_COLUMN = "_place"

# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_ROWS_PER_PARTITION_ID = 2**33
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 2**20


def range_partition(
    df: DataFrame,
    order: Sequence[str],
    n_rows: int,
    n_slices: int,
    columns: Sequence[str | Column],
) -> DataFrame:
    """Range-partition the `n_rows` rows of `df` into slices of roughly equal size, keeping only `columns`.

    Adds PARTITION_COLUMN, the 0-based slice number, and POSITION_COLUMN, which increases with the sort order.
    The boundaries are sampled from the `order` columns only, so the other columns are scanned just once.
    The result is staged, so later passes and task retries all see the same slices.
    """
    sort_key = struct(*order)
    samples_per_slice = min(_SAMPLES_PER_SLICE, _MAX_SAMPLES // n_slices)
    sample_df = df.select(sort_key.alias("place")).sample(
        min(1.0, samples_per_slice * n_slices / n_rows), seed=0
    )
    sorted_keys_df = sample_df.agg(sort_array(collect_list("place")).alias("places"))
    quantiles_sql = f"transform(sequence(1L, {n_slices - 1}), number -> get(places, int(number * size(places) / {n_slices})))"
    boundaries = from_json(
        lit(sorted_keys_df.select(to_json(expr(quantiles_sql))).first()[0]),
        ArrayType(sample_df.schema[0].dataType),
    )
    partitioned_df = with_slice_numbers(
        df, sort_key, sort_array(boundaries), n_slices
    ).repartitionById(n_slices, PARTITION_COLUMN)
    sorted_df = partitioned_df.sortWithinPartitions(*order)
    return stage(
        sorted_df.select(
            *columns,
            PARTITION_COLUMN,
            monotonically_increasing_id().alias(POSITION_COLUMN),
        ),
        "slices",
    )


def with_slice_numbers(
    df: DataFrame, value: Column, boundaries: Column, n_slices: int
) -> DataFrame:
    """Add PARTITION_COLUMN, the number of `boundaries` below `value`, using a binary search.

    `boundaries` must be sorted in ascending order and have fewer than `n_slices` elements.
    """
    df = df.withColumn(PARTITION_COLUMN, lit(0))
    for step in (2**bit for bit in reversed(range((n_slices - 1).bit_length()))):
        is_below = get(boundaries, col(PARTITION_COLUMN) + (step - 1)) < value
        df = df.withColumn(
            PARTITION_COLUMN, col(PARTITION_COLUMN) + when(is_below, step).otherwise(0)
        )
    return df


def with_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_column: str
) -> tuple[DataFrame, int]:
    """Return `df` with 0-based row numbers by `order`, and its row count, without a single-partition sort."""
    helper_columns = {
        PARTITION_COLUMN: spark_partition_id(),
        POSITION_COLUMN: monotonically_increasing_id(),
    }
    partitioned_df = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(helper_columns),
        "slices",
    )
    partition_sizes = dict(partitioned_df.groupBy(PARTITION_COLUMN).count().collect())
    row_number = (
        partition_row_offset(col(PARTITION_COLUMN), partition_sizes)
        + col(POSITION_COLUMN) % _ROWS_PER_PARTITION_ID
    )
    return partitioned_df.withColumn(output_column, row_number).drop(
        PARTITION_COLUMN, POSITION_COLUMN
    ), sum(partition_sizes.values())


def partition_row_offset(
    partition_id: Column, partition_sizes: Mapping[int, int]
) -> Column:
    """Return the number of rows in all partitions before `partition_id`, given each non-empty partition's size."""
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return get(constant(list(offsets), "array<bigint>"), partition_id)
