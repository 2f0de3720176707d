"""Exact substring deduplication of a corpus, using a suffix array partitioned across tasks.

A *window* is a substring of `min_length` bytes, and its *anchor* is its minimizer: the quarter-length substring with
the lowest hash. Equal windows have equal anchors, so each anchor's suffixes can be sorted independently. Adjacent
windows usually share an anchor and are shuffled together as one *segment*.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from panelmend.llm.arrays import (
    ngram_hashes,
    mix,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
    segment_sum,
    sliding_window_argmin,
)
from panelmend.llm.staging import (
    with_shuffle_join_hint,
    materialize_with_cleanup,
    materialize,
)
from panelmend.llm.suffix_arrays import SuffixArray
from panelmend.llm.tasks import (
    Columns,
    map_text_blocks,
    row_identity,
    column_type,
    column_to_numpy,
)
from panelmend.llm.texts import Texts, build_struct_lists
from panelmend.operators.skew import prepare_for_skew_join

_SPLIT_FACTOR = 8


def remove_repeats(
    docs: DataFrame,
    min_length: int,
    keep_first: bool = True,
    max_variants: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a repeated substring of `min_length` bytes from `docs`.

    Substrings are compared as UTF-8 within and across the full input texts; they may overlap but never span two texts.
    With `keep_first`, the first occurrence by id and position is not a duplicate. Otherwise all copies are removed.

    The text column holds the remaining text, with partially removed characters dropped. Adds `n_bytes` (input size),
    `removed` (maximal spans, as start and end byte offsets) and `kept` (the exact remaining bytes). Existing columns
    with these names are replaced; other columns are preserved.

    Identical segments are first deduplicated by 128-bit digest, so only the first copy is fetched and sorted. An anchor
    with more than `max_variants` distinct segments is split further, which bounds task size without losing matches.

    A null text stays null and has zero bytes. Null ids sort first. Rows with the same id and text are indistinguishable:
    they duplicate each other, but with `keep_first` each counts as the first. Empty input gives empty output.
    """
    if min_length < 1 or max_variants < 1:
        raise ValueError("min_length and max_variants must be positive")
    doc_key = row_identity(id_column, text_column).alias("doc")
    text = col(text_column).cast("string").cast("binary").alias("text")
    spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(
            docs.select(doc_key, text), min_length, keep_first, max_variants
        ),
    )

    docs = docs.drop("n_bytes", "removed", "kept")
    passthrough = docs.drop(text_column)
    keyed_docs = docs.select(
        doc_key,
        text,
        struct(*(passthrough[i] for i in range(len(passthrough.columns)))).alias("row"),
    )
    result_schema = "text string, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    docs_with_spans = (
        with_shuffle_join_hint(keyed_docs).join(spans, "doc", "left").drop("doc")
    )
    deduplicated = map_text_blocks(
        docs_with_spans, _cut, f"row {column_type(keyed_docs, 'row')}, {result_schema}"
    )
    remaining_text = coalesce("text", col("kept").cast("string"))
    columns = [
        (remaining_text if name == text_column else col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return deduplicated.select(
        *columns, "n_bytes", "removed", coalesce("kept", lit(b"")).alias("kept")
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, keep_first: bool, max_variants: int
) -> DataFrame:
    """Return the `spans` to remove for each `doc` that has any. Spans may overlap."""
    doc_field = f"doc {column_type(texts, 'doc')}"

    def extract_segments(block: pa.RecordBatch) -> Columns:
        return _extract_anchored_segments(block, min_length)

    def sort_suffixes(block: pa.RecordBatch) -> Columns:
        return _find_repeats_in_block(block, min_length, keep_first)

    schema = f"{doc_field}, start int, length int, lead int, anchor long, digest binary"
    duplicates, variants = _count_copies(
        map_text_blocks(texts, extract_segments, schema), keep_first
    )
    variants = materialize(_with_segment_bytes(variants, texts))
    sortable = variants.filter(col("n_variants") <= max_variants)
    cell_size = min_length
    while not (skewed := variants.filter(col("n_variants") > max_variants)).isEmpty():
        cell_size = -(-cell_size // _SPLIT_FACTOR)
        new_duplicates, variants = _count_copies(
            _split_segments(skewed, cell_size, min_length), keep_first
        )
        duplicates = duplicates.unionByName(new_duplicates)
        variants = materialize(variants)
        sortable = sortable.unionByName(
            variants.filter(col("n_variants") <= max_variants)
        )

    sortable = sortable.select("anchor", "doc", "start", "text")
    matches = map_text_blocks(
        sortable,
        sort_suffixes,
        f"{doc_field}, start int, length int",
        groups=["anchor"],
    )
    return (
        matches.unionByName(duplicates)
        .groupBy("doc")
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )


def _extract_anchored_segments(block: pa.RecordBatch, min_length: int) -> Columns:
    """Assign each window in the block to exactly one segment. `lead` is the anchor's byte offset in the segment."""
    texts = Texts.of(block["text"])
    anchor_length = max(1, min_length // 4)
    hashes = ngram_hashes(mix(np.arange(256)).take(texts.data), anchor_length)
    windows = ranges(texts.offsets[:-1], np.maximum(texts.lengths - min_length + 1, 0))
    anchors = sliding_window_argmin(hashes, min_length - anchor_length + 1).take(
        windows
    )
    bounds = run_offsets(anchors)
    starts = windows[bounds[:-1]]
    anchors = anchors[bounds[:-1]]
    lengths = np.diff(bounds) + min_length - 1
    digests = _hash_spans_128(texts.data, starts, lengths)
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    row_offsets = _collapse_periodic_repeats(doc_indices, digests)
    first_segments = row_offsets[:-1]
    ends = (starts + lengths)[row_offsets[1:] - 1]
    doc_indices = doc_indices[first_segments]
    starts = starts[first_segments]
    anchors = anchors[first_segments]
    hash_columns = hashes[anchors].view(np.int64), digests.to_binary().take(
        first_segments
    )
    return (
        block["doc"].take(doc_indices),
        starts - texts.offsets[doc_indices],
        ends - starts,
        anchors - starts,
        *hash_columns,
    )


def _hash_spans_128(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Texts:
    """Return a 128-bit digest per span. Spans are streamed, as a run of one byte value has a span at every position."""
    data, bounds = memoryview(data), zip(
        memoryview(starts), memoryview(starts + lengths)
    )
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds),
        "V16",
        len(starts),
    )
    return Texts(digests.view(np.uint8), digests.itemsize * np.arange(len(starts) + 1))


def _collapse_periodic_repeats(doc_indices: np.ndarray, digests: Texts) -> np.ndarray:
    """Return the offsets of segments that need their own row. Periodic text would otherwise emit one row per period.

    A segment that has already occurred twice in its document adds no information. If the preceding segment is also a
    later copy, and so will be removed entirely, that segment is extended to cover both.
    """
    segment_keys = doc_indices << 32 | digests.distinct()[1]
    order = np.argsort(segment_keys, kind="stable")
    n_earlier = np.zeros(len(doc_indices), np.int32)
    key_offsets = run_offsets(segment_keys[order])
    n_earlier[order] = np.arange(len(doc_indices)) - np.repeat(
        key_offsets[:-1], np.diff(key_offsets)
    )
    needs_row = np.ones(len(doc_indices) + 1, bool)
    needs_row[1:-1] = (n_earlier[1:] < 2) | (n_earlier[:-1] < 1)
    return np.flatnonzero(needs_row)


def _count_copies(segments: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicate segments, and the first occurrence of each variant for anchors with several."""

    def filter_repeated_anchors() -> DataFrame:
        staged = materialize(segments)
        return staged.join(
            prepare_for_skew_join(staged.groupBy("anchor").count().filter("count > 1")),
            "anchor",
            "left_semi",
        )

    candidates = materialize_with_cleanup(
        segments.sparkSession, filter_repeated_anchors
    )
    first = F.min(struct(*candidates.drop("anchor", "digest").columns)).alias("first")
    variants = materialize(
        candidates.groupBy("anchor", "digest").agg(count("*").alias("n_copies"), first)
    )

    first_position = struct("first.doc", "first.start").alias("first_place")
    duplicates = candidates.join(
        variants.filter("n_copies > 1").select("anchor", "digest", first_position),
        ["anchor", "digest"],
    )
    if keep_first:
        duplicates = duplicates.filter(struct("doc", "start") != col("first_place"))
    multi_variant_anchors = (
        variants.groupBy("anchor")
        .agg(count("*").alias("n_variants"))
        .filter("n_variants > 1")
    )
    first_occurrences = variants.join(
        prepare_for_skew_join(multi_variant_anchors), "anchor"
    ).select("anchor", "n_variants", "first.*")
    return duplicates.select("doc", "start", "length"), first_occurrences


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as `text`. Each document is joined once, regardless of how many segments it has."""
    fields = segments.drop("doc")

    def slice_segments(block: pa.RecordBatch) -> Columns:
        source = Texts.of(block["text"])
        requested = block["wanted"].flatten()
        doc_indices = column_to_numpy(block["wanted"].value_parent_indices())
        starts = source.offsets[doc_indices] + column_to_numpy(requested.field("start"))
        lengths = column_to_numpy(requested.field("length"))
        segment_bytes = Texts(
            source.data.take(ranges(starts, lengths)), lengths_to_offsets(lengths)
        )
        return (
            block["doc"].take(doc_indices),
            *requested.flatten(),
            segment_bytes.to_binary(),
        )

    segments_by_doc = segments.groupBy("doc").agg(
        collect_list(struct(*fields.columns)).alias("wanted")
    )
    columns = [("doc", column_type(texts, "doc")), *fields.dtypes, ("text", "binary")]
    joined = with_shuffle_join_hint(texts).join(
        prepare_for_skew_join(segments_by_doc), "doc"
    )
    # Deduplicate: a duplicate input row emits each segment again, which would then match itself as a repeat.
    return map_text_blocks(
        joined, slice_segments, ", ".join(map(" ".join, columns))
    ).distinct()


def _split_segments(segments: DataFrame, cell_size: int, min_length: int) -> DataFrame:
    """Split segments wherever the distance from window to anchor reaches a multiple of `cell_size`.

    The new anchor hashes the bytes shared by all windows in a cell, so equal windows still get the same key. At a cell
    size of 1 the anchor is the window itself, which has no variants.
    """
    min_lead = col("lead") - (col("length") - min_length)
    cells = segments.withColumn(
        "cell",
        explode(sequence(floor(min_lead / cell_size), floor(col("lead") / cell_size))),
    )
    cell_min = col("cell") * cell_size
    cell_max = col("cell") * cell_size + cell_size - 1
    lead = least(cell_max, "lead")
    offset = col("lead") - lead
    length = lead - greatest(cell_min, min_lead) + min_length
    text = substring("text", offset + 1, length)
    shared_bytes = substring(
        "text", col("lead") - cell_min + 1, min_length - cell_size + 1
    )
    return cells.select(
        "doc",
        (col("start") + offset).cast("int").alias("start"),
        length.cast("int").alias("length"),
        lead.cast("int").alias("lead"),
        text.alias("text"),
        xxhash64("anchor", "cell", shared_bytes).alias("anchor"),
        unhex(md5(text)).alias("digest"),
    )


def _find_repeats_in_block(
    block: pa.RecordBatch, min_length: int, keep_first: bool
) -> Columns:
    """Find repeated spans in a block of segments, sorted in corpus order so that earlier copies have lower positions."""
    sort_table = pa.table(
        [*block["doc"].flatten(), block["start"]], ["id", "text_hash", "start"]
    )
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    block = block.take(
        pc.sort_indices(sort_table, sort_keys, null_placement="at_start")
    )
    segments = Texts.of(block["text"])
    windows = ranges(segments.offsets[:-1], segments.lengths - min_length + 1)
    lengths, sources = SuffixArray(
        segments.data, windows, min_length
    ).longest_previous_factors()

    is_repeat = np.zeros(len(segments.data), bool)
    is_repeat[windows[lengths == min_length]] = True
    if not keep_first:
        is_repeat[windows[sources[lengths == min_length]]] = True
    runs = segments.runs(is_repeat)
    segment_indices = segment_ids(runs.offsets)
    starts = (
        column_to_numpy(block["start"])[segment_indices]
        + runs.starts
        - segments.offsets[segment_indices]
    )
    return block["doc"].take(segment_indices), starts, runs.lengths + min_length - 1


def _cut(block: pa.RecordBatch) -> Columns:
    """Remove the spans. `text` is set only if a span splits a character, where `kept` cannot be cast to a string."""
    texts = Texts.of(block["text"])
    spans = block["spans"].flatten()
    starts = texts.offsets[
        column_to_numpy(block["spans"].value_parent_indices())
    ] + column_to_numpy(spans.field("start"))
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, starts + column_to_numpy(spans.field("length")), -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    removed = texts.runs(is_removed)
    doc_indices = segment_ids(removed.offsets)
    starts = removed.starts - texts.offsets[doc_indices]
    kept_bytes = Texts(
        texts.data[~is_removed],
        lengths_to_offsets(
            texts.lengths - segment_sum(removed.lengths, removed.offsets)
        ),
    )

    is_char_boundary = np.append(texts.starts_character(), True)
    splits_char = (
        ~is_char_boundary[removed.starts]
        | ~is_char_boundary[removed.starts + removed.lengths]
    )
    repaired_texts = [None] * texts.n_texts
    kept_spans = texts.runs(~is_removed)
    for doc_index in set(doc_indices[splits_char].tolist()):
        doc_slice = slice(*kept_spans.offsets[doc_index : doc_index + 2])
        parts = (
            texts.data[start : start + n].tobytes()
            for start, n in zip(
                kept_spans.starts[doc_slice], kept_spans.lengths[doc_slice]
            )
        )
        repaired_texts[doc_index] = "".join(
            part.decode(errors="ignore") for part in parts
        )

    kept_bytes = pc.if_else(block["text"].is_valid(), kept_bytes.to_binary(), None)
    spans = build_struct_lists(
        removed.offsets, start=starts, end=starts + removed.lengths
    )
    return block["row"], repaired_texts, texts.lengths, spans, kept_bytes
