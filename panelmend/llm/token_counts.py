"""Exact token counting with a tokenizer compiled into a finite-state transducer."""

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from panelmend.llm.byte_pairs import BytePairTokenizer
from panelmend.llm.tasks import Columns, broadcast_model, with_text_results
from panelmend.llm.texts import Texts
from panelmend.sources.storage import Location, PathLike


def count_tokens(
    docs: DataFrame, tokenizer_file: PathLike, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, using a byte-level BPE `tokenizer.json`.

    Tokens are never materialized: each transducer transition records how many it emits. Texts are split into chunks at
    arbitrary boundaries, and a prefix scan composes the chunks' state maps. Requires no shuffle.

    Every row is counted independently, even if it is very long, duplicated or has no id. Null and empty texts count as
    0, and empty input gives empty output. Existing columns named like a result are replaced; others are preserved.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count(texts: Texts) -> Columns:
        return texts.lengths, tokenizer.value.count(texts)

    return with_text_results(docs, [text_column], count, "n_bytes long, n_tokens long")


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: PathLike) -> Broadcast:
    """Load and broadcast the tokenizer. Its size scales with the vocabulary, not the corpus."""
    return broadcast_model(
        spark, BytePairTokenizer(Location(spark, tokenizer_file).read_bytes())
    )
