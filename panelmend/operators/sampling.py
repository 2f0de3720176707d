"""Deterministic shuffling and exact random splits, based on a seeded hash of each row's unique key.

The result depends only on the keys and the seed, not on how the rows are stored, ordered or partitioned. Hashes are
uniformly distributed regardless of the data, so bucketing by their leading bits gives evenly sized buckets.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelmend.operators.slices import partition_row_offset

TRAIN = "train"
TEST = "test"

# Each pass counts the rows in 2 ** _BUCKET_BITS hash buckets and collects one count per bucket to the driver.
_BUCKET_BITS = 13
_MAX_CANDIDATES = 10_000


def shuffled(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Add a `position` column with each row's 1-based position in a seeded random order."""
    bucket = _hash_prefix(key, seed, _BUCKET_BITS).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rank = row_number().over(
        Window.partitionBy(bucket).orderBy(_random_key(key, seed), *key)
    )
    return df.withColumn("position", partition_row_offset(bucket, bucket_sizes) + rank)


def holdout_split(
    df: DataFrame, key: Sequence[str], test_fraction: float, seed: int
) -> Column:
    """Return an expression that labels exactly ceil(n * test_fraction) of the n rows 'test' and the rest 'train'.

    The test rows are those with the lowest hashes. The boundary row is found by counting passes over the key columns,
    so the full rows are never sorted or shuffled.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_fraction must lie from 0 to 1, not {test_fraction}")
    candidates_df = df.select(*key)
    bits = _BUCKET_BITS
    bucket_sizes = _bucket_sizes(candidates_df, key, seed, bits)
    rank = ceil(sum(size for _, size in bucket_sizes) * Fraction(str(test_fraction)))
    if rank == 0:
        return lit(TRAIN)
    while True:
        for bucket, size in bucket_sizes:
            if rank <= size:
                candidates_df = candidates_df.filter(
                    _hash_prefix(key, seed, bits) == bucket
                )
                break
            rank -= size
        bits += _BUCKET_BITS
        if size <= _MAX_CANDIDATES or bits >= 64:
            break
        bucket_sizes = _bucket_sizes(candidates_df, key, seed, bits)

    sort_keys = [_random_key(key, seed), *(col(name) for name in key)]
    sorted_df = candidates_df.orderBy(*sort_keys).select(*sort_keys)
    last_test_row = sorted_df.limit(rank).collect()[-1]
    boundary = (
        lit(value).cast(field.dataType)
        for value, field in zip(last_test_row, sorted_df.schema, strict=True)
    )
    return when(struct(*sort_keys) <= struct(*boundary), TEST).otherwise(TRAIN)


def _bucket_sizes(
    df: DataFrame, key: Sequence[str], seed: int, bits: int
) -> list[tuple[int, int]]:
    return sorted(df.groupBy(_hash_prefix(key, seed, bits)).count().collect())


def _random_key(key: Sequence[str], seed: int) -> Column:
    return _hash_prefix(key, seed, 63)


def _hash_prefix(key: Sequence[str], seed: int, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *key), 64 - bits)
