"""Small synthetic corpora for the tests."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = ("ba", "ko", "ri", "ten", "mu", "sal", "ve", "di", "on", "pra", "lu", "est")


def words(rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null, empty and very long texts, duplicate texts, rows and ids, and null ids."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 40)
    duplicate_row_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "Grüße, 世界! 😀\r\nit's\x00over",
        generate_text(rng, 110_000),
        duplicate_text,
        duplicate_text,
    ]
    return [
        *enumerate(texts),
        (20, duplicate_row_text),
        (20, duplicate_row_text),
        (21, "one"),
        (21, "two"),
        (None, duplicate_text),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], **extra_columns: object
) -> DataFrame:
    """Create a DataFrame of documents with three partitions. Each extra column is a list of values or a constant."""
    documents = list(documents)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
    }
    for name, values in extra_columns.items():
        columns[name] = (
            values if isinstance(values, list) else pa.repeat(values, len(documents))
        )
    return spark.createDataFrame(pa.table(columns)).repartition(3)
