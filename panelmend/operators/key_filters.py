"""Semi and anti joins on a Parquet scan that shuffle only its join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from panelmend.operators.skew import broadcast_limit, prepare_for_skew_join

_KEY = "_key"
_ROW = "_row"
_MARKS = "_marks"

# Each block of consecutive rows has a bitmap with one bit per row. A bitmap is under 128 bytes, one unit of weight.
_WORD_BITS = 64
_WORDS_PER_RUN = 8


def filter_by_keys(
    scan_df: DataFrame, key: Column, lookup_df: DataFrame, weight: int, *, keep: bool
) -> DataFrame:
    """Return the rows of `scan_df` whose `key` appears in `lookup_df`, or the unmatched rows if `keep` is False.

    The lookup keys are broadcast if their `weight` is within the broadcast limit. Otherwise they are joined with only
    the scan's keys, and the matches are stored in bitmaps addressed by a 64-bit hash of the file path and the row
    index. Full rows are shuffled only if the bitmaps are also too large to broadcast, and key skew does not affect
    that shuffle.
    """
    keys_df = lookup_df.select(key.alias(_KEY))
    limit = broadcast_limit(scan_df.sparkSession)
    if weight <= limit:
        return scan_df.join(
            broadcast(keys_df), key == col(_KEY), "left_semi" if keep else "left_anti"
        )

    block_keys = {
        "_file": xxhash64("_metadata.file_path"),
        "_run": expr(f"_metadata.row_index div {_WORD_BITS * _WORDS_PER_RUN}"),
    }
    word_index = expr(f"int({_ROW} div {_WORD_BITS} % {_WORDS_PER_RUN})")
    bit_mask = expr(f"shiftleft(1L, int({_ROW} % {_WORD_BITS}))")
    indexed_df = scan_df.withColumns({**block_keys, _ROW: col("_metadata.row_index")})
    matched_df = indexed_df.join(
        prepare_for_skew_join(keys_df.distinct()), key == col(_KEY), "left_semi"
    )
    words = (bit_or(when(word_index == i, bit_mask)) for i in range(_WORDS_PER_RUN))
    bitmaps_df = matched_df.groupBy(*block_keys).agg(array(*words).alias(_MARKS))
    n_blocks = indexed_df.select(*block_keys).distinct().count()
    joined_df = indexed_df.join(
        broadcast(bitmaps_df) if n_blocks <= limit else bitmaps_df,
        list(block_keys),
        "left",
    )
    is_match = coalesce(get(_MARKS, word_index).bitwiseAND(bit_mask), lit(0)) != 0
    return joined_df.filter(is_match if keep else ~is_match).select(scan_df.columns)
