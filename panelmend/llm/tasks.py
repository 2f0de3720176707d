"""Helpers for running NumPy code on blocks of texts inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelmend.llm.arrays import run_offsets, segment_sum
from panelmend.llm.texts import BLOCK_BYTES, Texts, iter_block_slices, byte_lengths

Columns = Sequence[np.ndarray | pa.Array | list]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def text_of(column: str) -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_identity(id_column: str, text_column: str) -> Column:
    """Return a row key that sorts by id and uses a text hash to distinguish rows with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def column_type(df: DataFrame, column: str) -> str:
    return df.select(column).schema[0].dataType.simpleString()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_text_results(
    df: DataFrame,
    text_columns: Sequence[str],
    compute: Callable[[Texts], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that `compute` derives from `text_columns`, replacing existing columns with the same names.

    `compute` receives one block of rows at a time, with the text columns concatenated in order. Only the texts are sent
    to Python, where memory use scales with `block_bytes` plus the longest row.
    """
    _limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for block in iter_block_slices(
                sum(map(byte_lengths, columns)), block_bytes
            ):
                texts = Texts.of(
                    pa.concat_arrays([column[block] for column in columns])
                )
                yield _to_record_batch(compute(texts), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic to prevent pushdown of filters on its results, which would evaluate it twice.
    compute_udf = arrow_udf(compute_blocks, result_schema).asNondeterministic()
    struct_column = result_schema.names[0]
    df = df.withColumn(struct_column, compute_udf(struct(*map(text_of, text_columns))))
    return df.withColumns(
        {name: df[struct_column][name] for name in result_schema.names}
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns instead of record batches."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    run.__name__ = compute.__name__
    return df.mapInArrow(run, schema)


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    groups: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to each block of rows in `df`. Block size is measured in bytes of the `text` column.

    Rows with equal values in the `groups` columns are placed in the same block, so group size must be bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, groups) if groups else batches:
            bounds = (
                group_offsets(batch, groups) if groups else np.arange(len(batch) + 1)
            )
            for block in iter_block_slices(
                segment_sum(byte_lengths(batch["text"]), bounds), block_bytes
            ):
                yield compute(batch[bounds[block.start] : bounds[block.stop]])

    run.__name__ = compute.__name__
    return map_batches(
        df.repartition(*groups).sortWithinPartitions(*groups) if groups else df,
        run,
        schema,
    )


def group_offsets(batch: pa.RecordBatch, groups: Sequence[str]) -> np.ndarray:
    return run_offsets(*(column_to_numpy(batch[name]) for name in groups))


def column_to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB default unless the session sets a size. The JVM and Python each hold several batches off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], groups: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        last_group_start = group_offsets(batch, groups)[-2]
        yield batch[:last_group_start]
        pending = [batch.take(np.arange(last_group_start, len(batch)))]
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use the standard pickler, which only pickles classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
