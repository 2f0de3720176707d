"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns. Handling of nulls, duplicate rows and empty tables is defined by each stage's
operator; the first stage drops null and empty texts.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panelmend.llm import queries
from panelmend.llm.languages import identify_languages, train_language_model
from panelmend.llm.near_duplicates import drop_near_duplicates
from panelmend.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from panelmend.llm.quality import score_quality, train_quality_model
from panelmend.llm.repeats import remove_repeats
from panelmend.llm.staging import materialize_with_cleanup
from panelmend.operators.skew import ensure_parallelism
from panelmend.session import get_or_create_session
from panelmend.sources.store import Store

MIN_LANGUAGE_SCORE = 0.5
# About 35 words: longer than a common phrase, but well below a 50-word passage.
MIN_REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not primarily written in one of the languages found in the `lang` column."""
    identified_df = identify_languages(_pack_columns(docs), train_language_model(docs))
    return _unpack_columns(
        identified_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using a classifier trained on those that have a label in the `labels` table."""
    scored_df = score_quality(
        _pack_columns(docs), train_quality_model(docs, queries.labels(spark, sf_dir))
    )
    return _unpack_columns(
        scored_df.filter(col("quality_score") >= queries.QUALITY_THRESHOLD), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, recompute `n_chars`, and drop documents that become empty."""
    deduplicated_df = remove_repeats(_pack_columns(docs), MIN_REPEAT_BYTES).filter(
        "n_bytes = 0 OR text != ''"
    )
    return _unpack_columns(deduplicated_df, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 2,048-token sequence."""
    tokenizer = queries.resolve_tokenizer_file(queries.BPE_TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on the `documents` and `labels` tables and write the training sequences to `sequences`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    command = parser.parse_args(arguments)
    spark = get_or_create_session()
    with Store(spark, command.output_dir).transaction() as transaction:
        sequences_df = transaction.replace(
            "sequences", assemble_sequences(run(spark, command.data_dir))
        )
    print(f"{sequences_df.count()} sequences are in {transaction.folder('sequences')}")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all non-text columns in a struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
