"""Find near-duplicate links within candidate groups of any size.

Each task joins one *tile*, a pair of blocks. Most groups fit in a single tile; larger groups are partitioned into
*blocks*. Each block is joined with itself and with a few central members, the group's *exemplars*. Documents connected
to the top-ranked exemplar are *settled*, and two settled documents need no comparison, so a dense cluster is resolved
in linear time.

The remaining documents are joined across block pairs so that no link is missed. Groups with many blocks are pruned
first. A pair that shares a *novel* shingle (one that no exemplar contains) is compared in the much smaller group for
that shingle. For any other pair, shingle counts give an upper bound on similarity, which rules out documents that only
share a template.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.arrays import lengths_to_offsets, ranges, segment_sum
from panelmend.llm.minhash import (
    NearDuplicateOptions,
    TileJoin,
    shingle_sets,
    minhash_signatures,
)
from panelmend.llm.staging import with_shuffle_join_hint, materialize
from panelmend.llm.tasks import (
    Columns,
    group_offsets,
    map_text_blocks,
    column_type,
    column_to_numpy,
)
from panelmend.llm.texts import Texts
from panelmend.operators.skew import prepare_for_skew_join

_N_EXEMPLARS = 4
_REGROUPINGS = 3
# Replicating a document to this many tiles is cheaper than regrouping it.
_FEW_BLOCKS = 8
_TILE_KEYS = ("group", "low", "high")


def find_spanning_links(
    candidates: DataFrame, texts: DataFrame, options: NearDuplicateOptions
) -> Iterator[DataFrame]:
    """Yield id pairs that span the connected components within each group, at most one per document and tile.

    `candidates` has one row per `group` and `id`, with the document's `n_shingles`, its `popularity`, and the
    `coordinates` whose posting lists it belongs to in that group. `texts` maps each id to its `text`.
    """
    candidates = materialize(candidates)
    for n_regroupings in count():
        members = materialize(
            _assign_member_roles(candidates, options)
            .join(with_shuffle_join_hint(texts), "id")
            .distinct()
        )
        joined = materialize(_join_within_blocks(members, options))
        yield joined.select("id", "root")

        multi_block = joined.filter("n_blocks > 1")
        members = members.filter("n_blocks > 1")
        max_blocks = (
            multi_block.filter("NOT is_settled").agg(F.max("n_blocks")).first()[0]
        )
        if max_blocks is None:
            return
        states = multi_block.groupBy("group", "n_blocks", "id", "n_shingles", "n_novel")
        states = states.agg(bool_or("is_settled").alias("is_settled"))
        if max_blocks <= _FEW_BLOCKS or n_regroupings == _REGROUPINGS:
            yield _join_across_blocks(states, members, options)
            return
        is_oversized = col("n_blocks") > _FEW_BLOCKS
        pruned_states = _filter_by_shingle_counts(
            states.filter(is_oversized), options.ratio
        )
        yield _join_across_blocks(
            materialize(pruned_states.unionByName(states.filter(~is_oversized))),
            members,
            options,
        )
        candidates = materialize(
            _regroup_by_novel_shingles(multi_block.filter(is_oversized), candidates)
        )
        texts = members.filter(is_oversized).select("id", "text").distinct()


def _assign_member_roles(
    candidates: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Return the members of groups of two or more, with `n_blocks` and the `is_exemplar` and `is_settled` flags."""
    rank = struct("popularity", "id")
    exemplar_bucket = pmod(xxhash64("id", "group"), _N_EXEMPLARS)
    groups = candidates.groupBy("group").agg(
        least(_block_count(lit(True), options), F.count("*") - 1).alias("n_blocks"),
        array(
            *(
                F.max(when(exemplar_bucket == bucket, rank))
                for bucket in range(_N_EXEMPLARS)
            )
        ).alias("exemplars"),
    )
    return candidates.join(
        prepare_for_skew_join(groups.filter("n_blocks > 0")), "group"
    ).selectExpr(
        "group",
        "id",
        "coordinates",
        "n_blocks",
        "n_blocks > 1 AND array_contains(exemplars.id, id) IS TRUE AS is_exemplar",
        "id = array_max(exemplars).id AS is_settled",
    )


def _join_within_blocks(members: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    n_blocks = col("n_blocks")
    block_ids = when(col("is_exemplar"), _all_block_ids(n_blocks)).otherwise(
        array(_hash_block_id(n_blocks))
    )
    return _join_tiles(
        members.withColumn("block", explode(block_ids)).withColumn(
            "other", col("block")
        ),
        options,
    )


def _filter_by_shingle_counts(states: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the members that could form a new link without sharing a novel shingle.

    In such a pair, the intersection is at most a member's non-novel shingles, and the union includes its novel shingles
    plus all of the other document's. This gives each member a `reach`, the size of the largest document it could match.
    Each document's size must be within the other's `reach`.
    """
    scaled_overlap = (col("n_shingles") - col("n_novel")) * similarity.denominator
    states = states.withColumn(
        "reach", floor(scaled_overlap / similarity.numerator) - col("n_novel")
    )
    by_size = states.groupBy("group", col("n_shingles").alias("size")).agg(
        F.max("reach").alias("of_all"),
        F.max(when(~col("is_settled"), col("reach"))).alias("of_unsettled"),
    )
    sizes = by_size.groupBy("group").agg(
        collect_list(struct("size", "of_all", "of_unsettled")).alias("sizes")
    )
    can_match = "exists(sizes, s -> s.size <= reach AND n_shingles <= if(is_settled, s.of_unsettled, s.of_all))"
    return (
        states.join(prepare_for_skew_join(sizes), "group")
        .filter(can_match)
        .drop("reach", "sizes")
    )


def _join_across_blocks(
    states: DataFrame, members: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Repartition members into new blocks, unsettled first, and join each unsettled block with every block."""
    is_settled = col("is_settled")
    n_unsettled = col("n_unsettled")
    n_settled = col("n_settled")
    block_counts = states.groupBy("group").agg(
        _block_count(~is_settled, options).alias("n_unsettled"),
        _block_count(is_settled, options).alias("n_settled"),
    )
    active = states.join(
        prepare_for_skew_join(block_counts.filter(n_unsettled > 0)), "group"
    )
    active = active.join(
        members.drop("is_settled", "n_blocks").withColumn("is_exemplar", lit(False)),
        ["group", "id"],
    )
    block_id = when(is_settled, n_unsettled + _hash_block_id(n_settled)).otherwise(
        _hash_block_id(n_unsettled)
    )
    other_blocks = _all_block_ids(
        when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled)
    )
    joined = _join_tiles(
        active.withColumn("block", block_id).withColumn("other", explode(other_blocks)),
        options,
    )
    return materialize(joined.select("id", "root"))


def _regroup_by_novel_shingles(joined: DataFrame, candidates: DataFrame) -> DataFrame:
    """Regroup candidates by the novel shingles shared with an unsettled member, keyed by each shingle's minimum id."""
    postings = joined.select(
        "group", "id", "is_settled", explode("novel_prefix").alias("shingle")
    )
    is_unresolved = (F.count("*") > 1) & ~bool_and("is_settled")
    hosts = (
        postings.groupBy("group", "shingle")
        .agg(when(is_unresolved, F.min("id")).alias("host"))
        .dropna()
    )
    assignments = (
        postings.join(prepare_for_skew_join(hosts), ["group", "shingle"])
        .select("group", "id", "host")
        .distinct()
    )
    return (
        candidates.join(assignments, ["group", "id"])
        .withColumn("group", xxhash64("group", "host"))
        .drop("host")
    )


def _join_tiles(members: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """Join each `block` with its `other` block, returning each member's `root`, settled flag and shingle statistics."""
    similarity = options.ratio
    matches = options.matches

    def join_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by(
            [(name, "ascending") for name in (*_TILE_KEYS, "block", "id")]
        )
        sets = shingle_sets(Texts.of(batch["text"]), options.shingle_words)
        signatures = minhash_signatures(sets, options.n_coordinates)
        in_prefix = np.zeros(signatures.shape, bool)
        in_prefix[
            batch["coordinates"].value_parent_indices(), batch["coordinates"].flatten()
        ] = True
        in_low_block = column_to_numpy(batch["block"]) < column_to_numpy(batch["high"])
        is_settled = column_to_numpy(batch["is_settled"])
        exemplar_mask = np.repeat(column_to_numpy(batch["is_exemplar"]), sets.lengths)
        roots = np.arange(len(batch))
        is_novel = np.zeros(len(sets.data), bool)

        for start, end in pairwise(group_offsets(batch, _TILE_KEYS).tolist()):
            rows = slice(start, end)
            shingles = slice(sets.offsets[start], sets.offsets[end])
            tile_sets = Texts(
                sets.data[shingles], sets.offsets[start : end + 1] - shingles.start
            )
            tile_join = TileJoin(
                tile_sets, signatures[rows], in_prefix[rows], matches, similarity
            )
            labels = tile_join.components(
                np.where(is_settled[rows], -1, roots[rows]), in_low_block[rows].sum()
            )
            _, first_rows, components = np.unique(
                labels, return_index=True, return_inverse=True
            )
            roots[rows], is_settled[rows] = start + first_rows[components], np.isin(
                labels, labels[is_settled[rows]][:1]
            )
            if exemplar_mask[shingles].any():
                is_novel[shingles] = tile_join.absent_from(exemplar_mask[shingles])
        results = (
            batch["id"].take(roots),
            is_settled,
            sets.lengths,
            *_novel_prefixes(sets, is_novel, similarity),
        )
        return batch["group"], batch["n_blocks"], batch["id"], *results

    tiles = members.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tiles = tiles.select(
        *_TILE_KEYS,
        "block",
        "n_blocks",
        "id",
        "text",
        "coordinates",
        "is_exemplar",
        "is_settled",
    )
    id_fields = f"id {column_type(members, 'id')}, root {column_type(members, 'id')}"
    state_fields = (
        "is_settled boolean, n_shingles long, n_novel long, novel_prefix array<long>"
    )
    return map_text_blocks(
        tiles,
        join_batch,
        f"group long, n_blocks long, {id_fields}, {state_fields}",
        groups=_TILE_KEYS,
    )


def _novel_prefixes(
    sets: Texts, is_novel: np.ndarray, similarity: Fraction
) -> tuple[np.ndarray, pa.Array]:
    """Return each set's novel shingle count and its lowest novel shingles, up to one more than a match can lack."""
    n_novel = segment_sum(is_novel, sets.offsets)
    max_distance = 1 - similarity
    prefix_lengths = np.minimum(
        n_novel, sets.lengths * max_distance.numerator // max_distance.denominator + 1
    )
    prefixes = sets.data[is_novel][
        ranges(lengths_to_offsets(n_novel)[:-1], prefix_lengths)
    ]
    return n_novel, pa.LargeListArray.from_arrays(
        lengths_to_offsets(prefix_lengths), prefixes.view(np.int64)
    )


def _block_count(condition: Column, options: NearDuplicateOptions) -> Column:
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(
            count_if(condition) / options.block_documents,
            n_shingles / options.block_shingles,
        )
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)
