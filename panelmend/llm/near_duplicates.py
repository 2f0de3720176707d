"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest are indexed by each (coordinate, value) pair.
Prefix filtering relies on two signatures with enough collisions sharing one of their rarest entries, the *prefix*. Each
posting list is assigned to the *group* of its smallest document id, so a cluster of near-duplicates, whose lists are
almost identical, is shuffled about once rather than once per list. Collisions are counted and links are verified within
those groups.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelmend.llm.candidate_groups import find_spanning_links
from panelmend.llm.components import find_connected_components
from panelmend.llm.minhash import (
    NearDuplicateOptions,
    hash_shingle_sets,
    shingle_sets,
    minhash_signatures,
)
from panelmend.llm.staging import materialize_with_cleanup, materialize
from panelmend.llm.tasks import Columns, map_text_blocks, row_identity, column_type
from panelmend.llm.texts import Texts
from panelmend.operators.skew import prepare_for_skew_join


def group_near_duplicates(
    docs: DataFrame,
    options: NearDuplicateOptions = NearDuplicateOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. Texts are not truncated, and every link
    is verified on the full shingle sets. Null texts and texts without words are never linked. Rows with a null id are
    not linked either; they are kept with a null component. Rows with the same id share their links and component.
    Other columns are not read, and empty input gives empty output.
    """
    groups = _build_duplicate_groups(docs, options, id_column, text_column)
    return groups.select(
        col("doc.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    options: NearDuplicateOptions = NearDuplicateOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates` with all their columns, deduplicated on id and text."""
    duplicates = (
        _build_duplicate_groups(docs, options, id_column, text_column)
        .filter("NOT kept")
        .select("doc")
    )
    keyed_rows = docs.select(
        row_identity(id_column, text_column).alias("doc"), struct("*").alias("row")
    )
    # One aggregation handles both exact duplicates and near-duplicates, so the texts are shuffled only once.
    grouped = keyed_rows.unionByName(duplicates, allowMissingColumns=True).groupBy(
        "doc"
    )
    flagged = grouped.agg(
        any_value("row").alias("row"), bool_and(col("row").isNotNull()).alias("kept")
    )
    return flagged.filter("kept").select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, options: NearDuplicateOptions, id_column: str, text_column: str
) -> DataFrame:
    text_bytes = col(text_column).cast("string").cast("binary")
    texts = docs.select(
        row_identity(id_column, text_column).alias("doc"), text_bytes.alias("text")
    )

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(Texts.of(batch["text"]), options.shingle_words)
        entries = minhash_signatures(sets, options.n_coordinates).ravel()
        signatures = pa.FixedSizeListArray.from_arrays(entries, options.n_coordinates)
        return (
            batch["doc"],
            sets.lengths,
            hash_shingle_sets(sets).to_binary(),
            signatures,
        )

    def build_groups() -> DataFrame:
        schema = f"doc {column_type(texts, 'doc')}, n_shingles long, digest binary, signature array<long>"
        sketches = materialize(
            map_text_blocks(texts, compute_sketches, schema)
        ).withColumn("id", col("doc.id"))
        can_link = (col("n_shingles") > 0) & col("id").isNotNull()
        sketch_aggs = (
            any_value(name).alias(name) for name in ("n_shingles", "signature")
        )
        deduped = materialize(
            sketches.filter(can_link)
            .groupBy("digest")
            .agg(F.min("id").alias("id"), *sketch_aggs)
        )

        links = find_spanning_links(
            _generate_candidates(deduped, options),
            texts.select("doc.id", "text"),
            options,
        )
        roots = find_connected_components(reduce(DataFrame.union, links)).toDF(
            "id", "root"
        )
        components = deduped.join(roots, "id", "left").select(
            "digest", coalesce("root", "id").alias("component_id")
        )
        labeled = sketches.filter(can_link).join(components, "digest")
        groups = labeled.unionByName(
            sketches.filter(~can_link).withColumn("component_id", col("id"))
        )
        return groups.select(
            "doc",
            "n_shingles",
            "component_id",
            expr("id <=> component_id").alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def _generate_candidates(
    sketches: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Return one row per (document, group), with the `coordinates` of the prefix entries assigned to that group.

    Entries unique to one document cannot collide and are dropped. The prefix is all remaining entries except the
    `matches - 1` most frequent. `popularity`, the total length of a document's posting lists, is highest for documents
    at the center of a cluster.
    """
    postings = sketches.select(
        "id", posexplode("signature").alias("coordinate", "entry")
    )
    list_stats = (
        postings.groupBy("entry")
        .agg(count("*").alias("length"), F.min("id").alias("host"))
        .filter("length > 1")
    )
    rarest_first = sort_array(
        collect_list(struct("length", "entry", "coordinate", "host"))
    )
    doc_lists = postings.join(prepare_for_skew_join(list_stats), "entry").groupBy("id")
    doc_lists = doc_lists.agg(
        rarest_first.alias("lists"), F.sum("length").alias("popularity")
    )
    prefix = F.slice("lists", 1, greatest(size("lists") - options.matches + 1, lit(0)))
    entries = doc_lists.select("id", "popularity", inline(prefix)).withColumn(
        "group", xxhash64("host")
    )
    prefixes = entries.groupBy("id", "popularity", "group").agg(
        collect_list("coordinate").alias("coordinates")
    )
    return prefixes.join(
        sketches.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id"
    )
