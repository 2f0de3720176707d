"""Jobs that apply the LLM operators to the `documents`, `labels` and `embeddings` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, crc32, get, length, sha2, size

from panelmend.llm.fingerprints import with_fingerprints
from panelmend.llm.languages import identify_languages, train_language_model
from panelmend.llm.licenses import scan_licenses
from panelmend.llm.near_duplicates import NearDuplicateOptions, group_near_duplicates
from panelmend.llm.neighbours import nearest_neighbours
from panelmend.llm.packing import tokenize_into_pieces, pack_pieces
from panelmend.llm.quality import score_quality, train_quality_model
from panelmend.llm.repeats import remove_repeats
from panelmend.llm.sentence_pieces import sample_segmentations
from panelmend.llm.token_counts import count_tokens
from panelmend.operators.skew import ensure_parallelism

BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
QUALITY_THRESHOLD = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns doc_id, text, lang, source and n_chars."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents, with columns doc_id and quality (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return f"{directory}/{filename}"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, with a checksum replacing its ids."""
    tokenizer_path = resolve_tokenizer_file(BPE_TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 400-byte substrings.

    Returns per-document removal counts and a SHA-256 digest of the remaining text.
    """
    n_bytes = col("n_bytes")
    remaining_text = col("kept")
    return remove_repeats(
        documents(spark, data_dir).select("doc_id", "text"),
        min_length=400,
        keep_first=False,
    ).select(
        "doc_id",
        n_bytes,
        (n_bytes - length(remaining_text)).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(remaining_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, which is equal for identical texts and similar for overlapping ones."""
    return with_fingerprints(documents(spark, data_dir)).select("doc_id", "fingerprint")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        documents(spark, data_dir),
        resolve_tokenizer_file(BPE_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > 512).alias("over_limit")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, plus the license and coverage of its first highest-coverage match."""
    scanned_df = scan_licenses(documents(spark, data_dir)).withColumn(
        "coverage", array_max("licenses.coverage")
    )
    best_match = get(
        F.filter("licenses", lambda match: match["coverage"] == col("coverage")), 0
    )
    return scanned_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        "coverage",
        col("licenses").alias("matches"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their five-word shingles."""
    return group_near_duplicates(
        documents(spark, data_dir), NearDuplicateOptions(similarity=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A third of the documents are `held_out` from training."""
    docs = documents(spark, data_dir).withColumn("held_out", _fold_id(3).eqNullSafe(1))
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score", "lang_spans AS spans"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, each with a round-trip decoding check."""
    model_path = resolve_tokenizer_file(SENTENCE_PIECE_MODEL_FILE, tokenizer_dir)
    return sample_segmentations(documents(spark, data_dir), model_path, n_samples=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A fifth of the documents are `held_out` from training."""
    docs = documents(spark, data_dir)
    is_held_out = _fold_id(5).eqNullSafe(0)
    scored_df = score_quality(
        docs, train_quality_model(docs, labels(spark, data_dir).filter(~is_held_out))
    )
    predicted = (
        (col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("quality_score").alias("score"),
        predicted,
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
