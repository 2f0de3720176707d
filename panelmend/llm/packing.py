"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from collections.abc import Mapping
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.arrays import lengths_to_offsets, segment_ids
from panelmend.llm.tasks import (
    Columns,
    map_text_blocks,
    broadcast_model,
    text_of,
    column_type,
)
from panelmend.llm.texts import Texts
from panelmend.llm.token_counts import broadcast_tokenizer
from panelmend.operators.skew import group_limit
from panelmend.sources.scratch import stage
from panelmend.sources.storage import PathLike

_MIN_SHARDS = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: PathLike,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and split the result into pieces of at most `capacity` tokens.

    Only documents that exceed `capacity` are split, and only the first piece can be shorter than `capacity`. The output
    columns are the document id, `piece` (0-based), `start` (token offset within the document), `length` and `ids`
    (token ids encoded as little-endian uint32).

    A null or empty text produces one piece containing only `eos_token_id`. Rows are processed independently, including
    those with null or duplicate ids. Other columns are ignored, and empty input produces no pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer.value.encode(Texts.of(batch["text"]))
        n_tokens = tokens.lengths + 1
        piece_offsets = lengths_to_offsets(-(-n_tokens // capacity))
        doc_indices = segment_ids(piece_offsets)
        lengths = np.full(len(doc_indices), capacity)
        lengths[piece_offsets[:-1]] = (n_tokens - 1) % capacity + 1
        token_ids = Texts(
            np.insert(tokens.data, tokens.offsets[1:], eos_token_id),
            lengths_to_offsets(lengths),
        )
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        starts = token_ids.offsets[:-1] - token_ids.offsets[piece_offsets[doc_indices]]
        return (
            batch["id"].take(doc_indices),
            piece_indices,
            starts,
            lengths,
            token_ids.to_binary(),
        )

    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    schema = f"`{id_column}` {column_type(docs, id_column)}, piece int, start long, length long, ids binary"
    return map_text_blocks(texts, tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, id_column: str = "doc_id"
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` using best-fit decreasing over the whole DataFrame.

    Pieces of equal length are interchangeable, so the packing is planned from the length histogram, which has at most
    `capacity` rows. Tasks then index the pieces by decreasing length and look up each index in the plan. The result is
    as tight as a sequential packing and is independent of the input partitioning.

    Ties in length are broken by a hash of the id and `piece`. Duplicate rows are packed separately. Other columns are
    preserved, except that existing `sequence_id` and `offset` columns are replaced. Raises `ValueError` if any `length`
    is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        pieces.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = broadcast_model(spark, plan_best_fit(histogram, capacity))

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = plan.value.places(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    n_shards = max(_MIN_SHARDS, max(histogram.values(), default=0) / group_limit(spark))
    ranked_df = _rank_within_length(pieces, id_column, ceil(log2(n_shards)))
    return ranked_df.select(
        "row", lookup_placement("length", "rank").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its token `ids`, plus piece document ids and offsets for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("doc"), "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc").alias("documents"),
            col("parts.offset").alias("offsets"),
        )
    )


class PackingPlan(NamedTuple):
    """Bin assignments for pieces indexed by decreasing length.

    Step i assigns consecutive pieces starting at `first_piece[i]` to consecutive bins starting at `first_bin[i]`. Each
    bin receives `per_bin[i]` pieces, placed after the `filled[i]` tokens it already contains.
    """

    first_of_length: np.ndarray
    first_piece: np.ndarray
    first_bin: np.ndarray
    per_bin: np.ndarray
    filled: np.ndarray

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin and offset of each piece, given its rank among pieces of the same length."""
        piece_indices = self.first_of_length[lengths] + ranks
        steps = np.searchsorted(self.first_piece, piece_indices, side="right") - 1
        bins_before, pieces_before = np.divmod(
            piece_indices - self.first_piece[steps], self.per_bin[steps]
        )
        return (
            self.first_bin[steps] + bins_before,
            self.filled[steps] + pieces_before * lengths,
        )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a best-fit decreasing plan from a histogram of piece lengths.

    The best-fit bin for a given length remains the best fit until it cannot take another such piece, after which the
    adjacent bins with the same free space are used. One segment tree lookup therefore assigns a range of pieces to a
    range of bins, and the plan size depends only on `capacity`.
    """
    open_bins = _OpenBins(capacity)
    first_index_by_length = np.zeros(capacity + 1, np.int64)
    open_bins.add(capacity, range(sum(histogram.values())))
    steps, n_placed = [], 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        first_index_by_length[length] = n_placed
        while n_remaining:
            free_space, bins = open_bins.pop_tightest(length)
            per_bin = min(free_space // length, n_remaining)
            n_bins = min(len(bins), n_remaining // per_bin)
            steps.append((n_placed, bins.start, per_bin, capacity - free_space))
            open_bins.add(free_space, bins[n_bins:])
            open_bins.add(free_space - per_bin * length, bins[:n_bins])
            n_placed = n_placed + n_bins * per_bin
            n_remaining = n_remaining - n_bins * per_bin
    return PackingPlan(
        first_index_by_length, *np.array(steps, np.int64).reshape(-1, 4).T.copy()
    )


class _OpenBins:
    """Ranges of open bins keyed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def pop_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _rank_within_length(
    pieces: DataFrame, id_column: str, shard_bits: int
) -> DataFrame:
    """Return each piece as a `row` struct, with its `length` and 0-based `rank` among pieces of that length.

    Each length is sharded by the leading bits of the sort hash, so common lengths do not skew the window partitions.
    """
    keyed_df = pieces.select(
        struct("*").alias("row"), "length", xxhash64(id_column, "piece").alias("order")
    )
    keyed_df = keyed_df.withColumn("shard", shiftright("order", 64 - shard_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        keyed_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("order")
    )
    return keyed_df.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )
