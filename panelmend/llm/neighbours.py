"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from panelmend.llm.arrays import lengths_to_offsets, ranges, run_offsets
from panelmend.llm.kmeans_tree import KMeansTree
from panelmend.llm.staging import materialize
from panelmend.llm.tasks import (
    Columns,
    group_offsets,
    map_batches,
    broadcast_model,
    column_type,
    column_to_numpy,
)
from panelmend.operators.skew import join_lookup, compute_weight

_PROBE_GROWTH_FACTOR = 1.1
_CELLS_PER_CORE = 3
_MAX_BATCH_ELEMENTS = 2**20
_ROUNDING_TOLERANCE = 1e-12


class IndexOptions(NamedTuple):
    """Options for building and partitioning the vector index.

    The tree is fitted on a sample of at most `sample_numbers` vector components, with at most one leaf per eight
    sampled vectors. All rows are indexed, whether or not they were sampled.

    A task loads one *cell* of up to roughly `cell_numbers` components at a time: either several small leaves or part
    of an oversized one. Each query is shuffled once to every cell it probes. A cell probed by more than `cell_queries`
    queries is replicated across several *lanes* (salt buckets), each of which handles a subset of those queries.
    """

    sample_numbers: int = 2**22
    branching: int = 32
    cell_numbers: int = 2**21
    cell_queries: int = 10_000
    seed: int = 42


class Calibration(NamedTuple):
    """The number of leaves to probe, and the resulting recall measured against an exhaustive search."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    options: IndexOptions = IndexOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index `vectors`, calibrate the search to `recall`, and return the `k` nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), the neighbour's id, and `score` (double-precision cosine
    similarity). Ties are broken by the smaller id. A query never matches its own id, and matches all other rows if
    there are fewer than `k`.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common dimension, or has
    null or non-finite elements. Identical rows are deduplicated. Different vectors with the same id are separate
    candidates, but share one ranking when used as queries. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    index = VectorIndex(vectors, options, id_column, vector_column)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


class VectorIndex:
    """An index that stores each valid vector with its assigned k-means tree leaf."""

    def __init__(
        self,
        vectors: DataFrame,
        options: IndexOptions = IndexOptions(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        self._columns = (id_column, vector_column)
        spark = vectors.sparkSession
        dimension_counts = (
            _filter_valid_vectors(vectors, *self._columns)
            .groupBy(size("vector").alias("size"))
            .count()
        )
        self._dimensions, n_rows = dimension_counts.orderBy(
            desc("count"), "size"
        ).first() or (1, 0)
        valid_df = self._taking_part(vectors)
        sample = _sample_by_hash(
            valid_df, max(1, options.sample_numbers // self._dimensions)
        ).toArrow()
        points = _l2_normalize(
            _to_scaled_matrix(sample["vector"].combine_chunks(), self._dimensions)
        ).astype(np.float32)
        n_leaves = min(ceil(2 * sqrt(n_rows)), len(points) // 8)
        self._tree = KMeansTree(points, n_leaves, options.branching, options.seed)

        self._rows = materialize(
            _assign_leaves(valid_df, broadcast_model(spark, self._tree))
        )
        n_cells = _CELLS_PER_CORE * spark.sparkContext.defaultParallelism
        self._cell_rows = 1 + min(
            options.cell_numbers // self._dimensions, n_rows // n_cells
        )
        self._cell_queries = options.cell_queries
        self._arranged_for = cache(self._arrange)

    @property
    def n_leaves(self) -> int:
        return int(np.sum(np.diff(self._tree.first_child) == 0))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top `k` from its `n_probes` best leaves, probing more if they have too few rows."""
        neighbours = self._nearest(self._taking_part(queries), k, n_probes)
        return neighbours.select(
            "query_id", "rank", col("id").alias(self._columns[0]), "score"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> Calibration:
        """Increase the probe count until a sample of queries reaches `recall` against an exhaustive search."""
        sample = _sample_by_hash(self._taking_part(queries), max_queries).toArrow()
        ground_truth = self._nearest(
            queries.sparkSession.createDataFrame(sample), k, self.n_leaves
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        required_probes = []
        vectors = _l2_normalize(
            _to_scaled_matrix(sample["vector"].combine_chunks(), self._dimensions)
        )
        for query_id, vector in zip(sample["id"].to_pylist(), vectors):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self._tree.best_bins_first(vector), start=1)
            }
            required_probes += [
                leaf_ranks[leaf] for leaf in true_leaves.get(query_id, ())
            ]
        n_probes = 1
        required_probes = np.array(required_probes or [1])
        while np.mean(required_probes <= n_probes) < min(recall, 1):
            n_probes = min(ceil(n_probes * _PROBE_GROWTH_FACTOR), self.n_leaves)
        return Calibration(n_probes, float(np.mean(required_probes <= n_probes)))

    def _taking_part(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors, *self._columns).filter(
            size("vector") == self._dimensions
        )

    def _arrange(self, k: int) -> tuple[DataFrame, Broadcast]:
        """Return the candidate rows for a top-`k` search and their broadcast cell layout.

        Identical vectors tie on score, so only their `k` smallest ids can be returned, plus one in case the query is
        among them. Dropping the remaining duplicates from oversized leaves does not change the result, and avoids
        comparing all pairs of duplicates.
        """
        df = self._rows
        leaf_sizes = self._leaf_sizes(self._rows)
        if oversized_leaves := np.flatnonzero(
            leaf_sizes > max(self._cell_rows, k + 1)
        ).tolist():
            is_oversized = col("leaf").isin(oversized_leaves)
            duplicate_rank = row_number().over(
                Window.partitionBy("leaf", "vector").orderBy("id")
            )
            capped_df = (
                df.filter(is_oversized)
                .withColumn("copy", duplicate_rank)
                .filter(col("copy") <= k + 1)
                .drop("copy")
            )
            df = df.filter(~is_oversized).unionByName(materialize(capped_df))
            leaf_sizes = self._leaf_sizes(df)
        return df, broadcast_model(
            df.sparkSession,
            _CellLayout(self._tree, lengths_to_offsets(leaf_sizes), self._cell_rows),
        )

    def _leaf_sizes(self, df: DataFrame) -> np.ndarray:
        counts = df.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(self._tree.centres), np.int64)
        sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return sizes

    def _nearest(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        (indexed_df, layout), id_type = self._arranged_for(k), column_type(
            self._rows, "id"
        )

        def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                probes
                for batch in batches
                for probes in layout.value.probes(batch, k, n_probes)
            )

        @arrow_udf("long")
        def assign_cell(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.value.cells(leaves.to_numpy(), hashes.to_numpy()))

        def scan_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _scan_cells(batches, k)

        schema = f"id {id_type}, vector array<double>, cell long, leaves array<long>"
        probes = materialize(map_batches(queries.distinct(), generate_probes, schema))
        cells = _replicate_cells_to_lanes(
            indexed_df.withColumn("cell", assign_cell("leaf", xxhash64("id"))),
            probes,
            self._cell_queries,
        )
        candidates = map_batches(
            cells,
            scan_cells,
            f"query_id {id_type}, id {id_type}, leaf long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)


class _CellLayout(NamedTuple):
    """A range partitioning of the indexed rows, ordered by leaf, into equal-sized cells."""

    tree: KMeansTree
    leaf_offsets: np.ndarray
    cell_rows: int

    def cells(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        starts = self.leaf_offsets[leaves]
        ends = self.leaf_offsets[leaves + 1]
        return (starts + hashes % (ends - starts)) // self.cell_rows

    def probes(
        self, queries: pa.RecordBatch, k: int, n_probes: int
    ) -> Iterator[Columns]:
        """Yield batches with one row per query and probed cell, listing the leaves to search in that cell."""
        leaf_sizes = np.diff(self.leaf_offsets).tolist()
        dimensions = self.tree.centres.shape[1]
        batch_size = max(
            1,
            _MAX_BATCH_ELEMENTS
            // (
                n_probes + dimensions * int(1 + self.leaf_offsets[-1] // self.cell_rows)
            ),
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            query_leaf_pairs = []
            for query_idx, vector in enumerate(
                _l2_normalize(_to_scaled_matrix(batch["vector"], dimensions))
            ):
                n_candidates = 0
                for rank, leaf in enumerate(self.tree.best_bins_first(vector)):
                    if rank >= n_probes and n_candidates > k:
                        break
                    if leaf_sizes[leaf]:
                        query_leaf_pairs.append((query_idx, leaf))
                        n_candidates += leaf_sizes[leaf]
            rows, leaves = np.array(sorted(query_leaf_pairs), np.int64).reshape(-1, 2).T
            first_cells = self.leaf_offsets[leaves] // self.cell_rows
            n_cells = (
                (self.leaf_offsets[leaves + 1] - 1) // self.cell_rows - first_cells + 1
            )
            rows = np.repeat(rows, n_cells)
            leaves = np.repeat(leaves, n_cells)
            cells = ranges(first_cells, n_cells)
            offsets = run_offsets(rows, cells)
            probe_rows = batch.take(rows[offsets[:-1]])
            yield probe_rows["id"], probe_rows["vector"], cells[
                offsets[:-1]
            ], pa.LargeListArray.from_arrays(offsets, leaves)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_nulls = exists("vector", isnull)
    return df.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < float("inf")) & ~has_nulls
    )


def _sample_by_hash(df: DataFrame, n_rows: int) -> DataFrame:
    return df.orderBy(xxhash64("id"), "vector").limit(n_rows)


def _assign_leaves(df: DataFrame, tree: Broadcast) -> DataFrame:
    @arrow_udf("long")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.value.leaves_of(
                _l2_normalize(_to_scaled_matrix(vectors, tree.value.centres.shape[1]))
            )
        )

    return df.distinct().withColumn("leaf", assign_leaf("vector"))


def _replicate_cells_to_lanes(
    indexed_df: DataFrame, probes: DataFrame, queries_per_lane: int
) -> DataFrame:
    """Replicate each probed cell's vectors to all its lanes, each followed by up to about `queries_per_lane` probes."""
    lane_counts = materialize(
        probes.groupBy("cell").agg(
            F.ceil(count("*") / queries_per_lane).alias("n_lanes")
        )
    )
    combined_df = join_lookup(
        indexed_df.unionByName(probes, allowMissingColumns=True),
        lane_counts,
        ["cell"],
        weight=compute_weight(lane_counts),
    )
    combined_df = combined_df.withColumn("is_query", col("leaf").isNull())
    n_lanes = col("n_lanes")
    hashed_lane = array(pmod(xxhash64("id", "vector"), n_lanes))
    all_lanes = sequence(lit(0), n_lanes - 1)
    salted_df = combined_df.withColumn(
        "lane", explode(when(col("is_query"), hashed_lane).otherwise(all_lanes))
    ).drop("n_lanes")
    return salted_df.repartition("cell", "lane").sortWithinPartitions(
        "cell", "lane", "is_query", "id"
    )


def _scan_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Buffer each lane's indexed vectors, which must arrive first, then search them for each batch of its queries."""
    current_key, buffered = None, []
    for batch in batches:
        for start, end in pairwise(
            group_offsets(batch, ["cell", "lane", "is_query"]).tolist()
        ):
            group = batch[start:end]
            if (key := (group["cell"][0], group["lane"][0])) != current_key:
                current_key, buffered = key, []
            if not group["is_query"][0].as_py():
                buffered.append(group)
            elif buffered:
                yield from _nearest_in_cell(pa.concat_batches(buffered), group, k)


def _nearest_in_cell(
    candidates: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> Iterator[Columns]:
    """Yield each query's top `k` neighbours within one cell.

    Candidates are shortlisted with a matrix product. Its rounding error depends on row position, so the shortlist is
    then rescored exactly.
    """
    dimensions = len(candidates["vector"][0])
    ids = column_to_numpy(candidates["id"])
    leaves = column_to_numpy(candidates["leaf"])
    vectors = _to_scaled_matrix(candidates["vector"], dimensions)
    unit_vectors = _l2_normalize(vectors)
    leaf_indices = leaves - leaves.min()
    batch_size = max(
        1, _MAX_BATCH_ELEMENTS // max(len(candidates), int(leaf_indices.max()))
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_vectors = _to_scaled_matrix(batch["vector"], dimensions)
        # Two padding columns absorb out-of-range probed leaves, which have no rows in this cell.
        is_probed = np.zeros((len(batch), leaf_indices.max() + 3), bool)
        probed_indices = np.clip(
            column_to_numpy(batch["leaves"].flatten()) - leaves.min(),
            -1,
            leaf_indices.max() + 1,
        )
        is_probed[
            np.repeat(np.arange(len(batch)), batch["leaves"].value_lengths()),
            probed_indices,
        ] = True
        is_eligible = is_probed[:, leaf_indices] & (
            column_to_numpy(batch["id"])[:, None] != ids
        )
        approx_scores = np.where(
            is_eligible, _l2_normalize(query_vectors) @ unit_vectors.T, -np.inf
        )
        kth_scores = np.partition(approx_scores, -min(k, len(candidates)), axis=1)[
            :, [-min(k, len(candidates))]
        ]
        rows, columns = np.nonzero(
            is_eligible & (approx_scores >= kth_scores - _ROUNDING_TOLERANCE)
        )

        chunks = np.array_split(
            np.arange(len(rows)), 1 + len(rows) * dimensions // _MAX_BATCH_ELEMENTS
        )
        scores = np.concatenate(
            [
                _cosine_similarities(
                    query_vectors[rows[chunk]], vectors[columns[chunk]]
                )
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((-scores, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        yield batch["id"].take(rows[top_k]), candidates["id"].take(
            columns[top_k]
        ), leaves[columns[top_k]], scores[top_k]


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to keep squares from overflowing. Cosines are unchanged."""
    matrix = column_to_numpy(vectors.flatten()).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
