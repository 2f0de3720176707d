"""Document fingerprints based on locally consistent parsing.

A text is split into phrases, each phrase is hashed, and the sequence of hashes is split again until one root hash
remains. Phrase boundaries depend only on a few neighbouring symbols. A passage is therefore parsed the same way at any
position, except near its ends, and all texts that contain it share the hashes of its inner phrases.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    sort_array,
    split,
    try_divide,
)

from panelmend.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_32_BITS_MASK,
    mix,
    lengths_to_offsets,
    run_offsets,
)
from panelmend.llm.tasks import (
    Columns,
    map_text_blocks,
    text_of,
    column_type,
    with_text_results,
)
from panelmend.llm.texts import Texts

# Rounds of deterministic coin tossing needed to reduce 64-bit hashes to the labels 0 to 5.
_COIN_TOSS_ROUNDS = 4
# Keep blocks small: parsing allocates several 64-bit values per input byte.
_BLOCK_BYTES = 2**17
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class PhraseLevel(NamedTuple):
    """The phrases at one parse level of a block: their hashes (`names`), byte offsets, lengths and text indices."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray


def with_fingerprints(
    docs: DataFrame,
    size: int = 128,
    min_bytes: int = 12,
    text_columns: Sequence[str] = ("text",),
    output_columns: Sequence[str] = ("fingerprint",),
) -> DataFrame:
    """Add a full-text fingerprint for each of `text_columns`, named by `output_columns`. Requires no shuffle.

    A fingerprint is a colon-separated list of hexadecimal values. The first is the 64-bit hash of the whole text, so
    fingerprints are equal only for equal texts, barring hash collisions. The rest are the `size` smallest 32-bit hashes
    of its phrases of at least `min_bytes`, which `fingerprint_similarity` compares.

    Null is treated as empty text, which has an all-zero hash and no phrases. Rows are processed independently, and
    empty input gives empty output. Existing columns are preserved unless their names are in `output_columns`.
    """

    def fingerprint_block(texts: Texts) -> Columns:
        distinct_texts, inverse_indices = texts.distinct()
        fingerprints = pa.array(_compute_fingerprints(distinct_texts, size, min_bytes))
        return [
            fingerprints.take(indices)
            for indices in np.split(inverse_indices, len(output_columns))
        ]

    schema = ", ".join(
        f"`{name}` string" for name, _ in zip(output_columns, text_columns, strict=True)
    )
    return with_text_results(
        docs,
        text_columns,
        fingerprint_block,
        schema,
        _BLOCK_BYTES * len(output_columns),
    )


def fingerprint_similarity(left: Column, right: Column, size: int = 128) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from fingerprints of the given `size`.

    Returns 1 for equal fingerprints, including those of two empty texts, and null if either is null.
    """
    left_hashes, right_hashes = (
        F.slice(split(fingerprint, ":"), 2, size) for fingerprint in (left, right)
    )
    union_sketch = F.slice(sort_array(array_union(left_hashes, right_hashes)), 1, size)
    shared_hashes = array_intersect(
        array_intersect(left_hashes, right_hashes), union_sketch
    )
    return coalesce(
        try_divide(array_size(shared_hashes), array_size(union_sketch)),
        (left == right).cast("double"),
    )


def extract_phrases(
    docs: DataFrame,
    min_bytes: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per phrase of at least `min_bytes`: the id, `level`, `start` and `length` in bytes, and `name`.

    `name` is the phrase's content hash, so grouping by it finds passages shared between documents. Null and empty texts
    produce no rows.
    """

    def extract_block_phrases(block: pa.RecordBatch) -> Columns:
        texts = Texts.of(block["text"])
        phrases = [np.zeros((5, 0), np.int64)]
        for level_number, level in enumerate(parse_phrase_levels(texts), start=1):
            hashes, starts, lengths, rows = (
                column[level.lengths >= min_bytes] for column in level
            )
            starts -= texts.offsets[rows]
            phrases.append(
                [
                    rows,
                    np.full(len(rows), level_number),
                    starts,
                    lengths,
                    hashes.view(np.int64),
                ]
            )
        rows, *columns = np.concatenate(phrases, axis=1)
        return block["id"].take(rows), *columns

    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    schema = f"`{id_column}` {column_type(docs, id_column)}, level int, start long, length long, name long"
    return map_text_blocks(texts, extract_block_phrases, schema)


def parse_phrase_levels(texts: Texts) -> Iterator[PhraseLevel]:
    """Yield phrase levels bottom-up. A text is excluded from later levels once it is reduced to a single phrase."""
    symbols, starts, is_first = (
        texts.data,
        np.arange(len(texts.data)),
        texts.edges()[:-1],
    )
    active_texts = np.flatnonzero(texts.lengths)
    powers, inverse_powers = (
        np.broadcast_to(base, len(symbols)).cumprod()
        for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_64_INVERSE)
    )
    while len(symbols):
        # Coin tossing requires adjacent symbols to differ, so collapse runs of the same symbol first.
        is_run_start = is_first.copy()
        is_run_start[1:] |= symbols[1:] != symbols[:-1]
        symbols, starts, is_first = (
            symbols[is_run_start],
            starts[is_run_start],
            is_first[is_run_start],
        )
        boundaries = np.flatnonzero(_find_phrase_starts(symbols, is_first))

        # Compute a polynomial hash of each phrase's runs. Dividing by its first power makes it position-independent.
        prefix_sums = lengths_to_offsets(
            (_hash_runs(symbols, is_run_start) * powers[: len(symbols)]).view(np.int64)
        )
        symbols = mix(
            np.diff(prefix_sums.take(boundaries), append=prefix_sums[-1]).view(
                np.uint64
            )
            * inverse_powers.take(boundaries)
        )
        starts = starts.take(boundaries)
        is_first = is_first.take(boundaries)

        n_phrases = np.diff(np.flatnonzero(is_first), append=len(boundaries))
        ends = np.append(starts[1:], 0)
        ends[np.cumsum(n_phrases) - 1] = texts.offsets.take(active_texts + 1)
        yield PhraseLevel(
            symbols, starts, ends - starts, np.repeat(active_texts, n_phrases)
        )
        if n_phrases.min() == 1:
            is_active = np.repeat(n_phrases > 1, n_phrases)
            active_texts = active_texts[n_phrases > 1]
            symbols, starts, is_first = (
                symbols[is_active],
                starts[is_active],
                is_first[is_active],
            )


def _compute_fingerprints(texts: Texts, size: int, min_bytes: int) -> list[str]:
    root_hashes = np.zeros(texts.n_texts, np.uint64)
    keys_by_level = [np.zeros(0, np.int64)]
    min_lengths = np.minimum(texts.lengths, min_bytes)
    for level in parse_phrase_levels(texts):
        eligible = np.flatnonzero(level.lengths >= min_lengths.take(level.texts))
        hashes = level.names.take(eligible)
        text_indices = level.texts.take(eligible)
        # A text's last level contains only its root hash, which overwrites the values from lower levels.
        root_hashes[text_indices] = hashes
        keys_by_level.append(text_indices << 32 | (hashes >> 32).view(np.int64))
    hashes = np.sort(np.concatenate(keys_by_level))
    hashes = hashes[run_offsets(hashes)[:-1]]
    sketches = np.split(
        (hashes & LOW_32_BITS_MASK).astype(">u4"),
        np.searchsorted(hashes, np.arange(1, texts.n_texts) << 32),
    )
    return [
        f"{root_hash:016x}:{sketch[:size].tobytes().hex(':', 4)}".removesuffix(":")
        for root_hash, sketch in zip(root_hashes.tolist(), sketches)
    ]


def _hash_runs(symbols: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Hash each run's symbol and length to 64 bits. Only the few runs longer than 1 need rehashing."""
    hashes = (
        mix(np.arange(256)).take(symbols)
        if symbols.dtype == np.uint8
        else symbols.copy()
    )
    repeat_positions = np.flatnonzero(~is_run_start)
    run_indices = repeat_positions - np.arange(1, len(repeat_positions) + 1)
    np.add.at(hashes, run_indices, GOLDEN_RATIO_64)
    hashes[run_indices] = mix(hashes[run_indices])
    return hashes


def _find_phrase_starts(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts: the local maxima of the labels produced by deterministic coin tossing.

    Each round relabels a symbol with the position and value of the lowest bit in which it differs from its left
    neighbour, so adjacent labels stay distinct. Once six labels remain, maxima are 2 to 10 symbols apart.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_first)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(labels)
        np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_phrase_start = is_first.copy()
    is_phrase_start[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~is_first[:-2]
        & ~is_first[2:]
    )
    return is_phrase_start
