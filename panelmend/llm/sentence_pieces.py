"""SentencePiece encoding and decoding, with distinct sampled segmentations for subword regularization."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from panelmend.llm.arrays import lengths_to_offsets, segment_ids
from panelmend.llm.lattice import Lattice, PieceTrie
from panelmend.llm.tasks import (
    Columns,
    map_text_blocks,
    broadcast_model,
    text_of,
    column_type,
    column_to_numpy,
    with_text_results,
)
from panelmend.llm.texts import Texts
from panelmend.sources.storage import Location, PathLike

_SPACE_MARKER = "▁"
# Larger blocks contain more repeated words, and the lattice is built only once per distinct word.
_BLOCK_BYTES = 2**20


def sample_segmentations(
    docs: DataFrame,
    model_file: PathLike,
    n_samples: int,
    alpha: float = 0.5,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample `n_samples` distinct segmentations of each full text, without replacement. Requires no shuffle.

    A segmentation's probability is proportional to the product of its piece probabilities raised to `alpha`. The output
    columns are the id, `sample` (zero-based draw order), `ids`, `log_probability`, `inclusion_score` (log inclusion
    probability, for unbiased weighting) and `is_lossless` (whether the ids decode to exactly the input text).
    `is_lossless` is false when the model's normalization changes the text, as it does for the character U+2581.

    Sampling depends only on the row's id, its text and `seed`, so it is deterministic across retries and repartitioning.
    Duplicate rows get identical samples, and a null id is treated like any other id. A text with fewer segmentations
    returns all of them; a null or empty text returns one with no ids. Other columns are not read, and empty input gives
    empty output.
    """
    model = _broadcast_model(docs.sparkSession, model_file)
    trie = broadcast_model(docs.sparkSession, model.value.trie(alpha))

    def sample_block(block: pa.RecordBatch) -> Columns:
        lattice = Lattice(trie.value, model.value.normalize(block["text"]))
        samples_per_text = lattice.sample(column_to_numpy(block["seed"]), n_samples)
        offsets = lengths_to_offsets(
            np.array([len(samples) for samples in samples_per_text])
        )
        row_indices = segment_ids(offsets)
        ids, *scores = zip(
            *(sample for samples in samples_per_text for sample in samples)
        )
        ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(list(map(len, ids)))), np.concatenate(ids)
        )
        is_lossless = pc.equal(model.value.decode(ids), block["text"].take(row_indices))
        return (
            block["id"].take(row_indices),
            np.arange(len(row_indices)) - offsets[row_indices],
            ids,
            *scores,
            is_lossless,
        )

    keys = col(id_column).alias("id"), xxhash64(lit(seed), id_column).alias("seed")
    result_schema = "sample int, ids array<int>, log_probability double, inclusion_score double, is_lossless boolean"
    schema = f"`{id_column}` {column_type(docs, id_column)}, {result_schema}"
    texts = docs.select(*keys, text_of(text_column).alias("text"))
    return map_text_blocks(texts, sample_block, schema, block_bytes=_BLOCK_BYTES)


def encode_pieces(
    docs: DataFrame, model_file: PathLike, text_column: str = "text"
) -> DataFrame:
    """Add `ids`, the model's default segmentation of each full text. Null and empty texts get an empty array."""
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(texts: Texts) -> Columns:
        return [
            model.value.processor.encode(
                texts.to_binary().cast(pa.large_string()).to_pylist(), num_threads=1
            )
        ]

    return with_text_results(docs, [text_column], encode, "ids array<int>")


def decode_pieces(
    df: DataFrame, model_file: PathLike, ids_column: str = "ids"
) -> DataFrame:
    """Decode piece ids into `text`, which is null if the array is null or contains a null or out-of-vocabulary id."""
    model = _broadcast_model(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (model.value.decode(ids) for ids in batches)

    return df.withColumn("text", decode(col(ids_column).cast("array<long>")))


class PieceModel:
    """A SentencePiece model with a lookup table from piece id to surface bytes."""

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._bytes, self._pieces, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._bytes[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                self._pieces[surfaces[-1]] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_blank = processor.normalize("a").startswith(_SPACE_MARKER)

    def trie(self, alpha: float) -> PieceTrie:
        """Build a trie of the pieces, weighted by `alpha` times their log-probabilities.

        BPE models store ranks instead of probabilities, so probabilities are derived from the ranks using Zipf's law.
        """
        if len(self._bytes) < 256:
            raise ValueError(
                "Sampling needs a model with byte fallback, so that every text has a segmentation"
            )
        scores = np.array(
            [
                self.processor.get_score(piece_id)
                for piece_id in range(len(self._surfaces))
            ]
        )
        normal_ids = np.array(list(self._pieces.values()))
        byte_ids = np.array([self._bytes[byte] for byte in range(256)])
        if np.array_equal(scores, np.rint(scores)):
            ranks = np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = (
                -np.log(ranks * np.sum(1 / ranks))
            )
        scores[byte_ids] = scores[normal_ids].min()
        return PieceTrie(self._pieces, alpha * scores, byte_ids)

    def normalize(self, texts: pa.Array) -> Texts:
        normalized = [
            self.processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return Texts.of(pa.array(normalized, pa.large_string()))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        is_valid = column_to_numpy(ids.is_valid())
        invalid_positions = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._surfaces))
        )
        is_valid[np.searchsorted(offsets, invalid_positions, side="right") - 1] = False
        surfaces = Texts.of(
            self._surfaces.take(flat_ids.clip(0, len(self._surfaces) - 1))
        )
        joined = Texts(surfaces.data, surfaces.offsets[offsets]).to_binary().to_pylist()
        dummy_prefix = b" " * self._adds_blank
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in joined
            ],
            pa.string(),
            ~is_valid,
        )


def _broadcast_model(spark: SparkSession, model_file: PathLike) -> Broadcast:
    return broadcast_model(spark, PieceModel(Location(spark, model_file).read_bytes()))
