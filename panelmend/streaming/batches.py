"""Apply each micro-batch of a stream to stored tables exactly once.

The jobs accept arbitrarily late messages, so no watermark could expire their state, and one customer's state can be
too large for a single task. State is therefore kept in tables, which are read in parallel, not in Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import DataStreamWriter

from panelmend.operators.skew import broadcast_limit, prepare_for_skew_join
from panelmend.sources.store import Snapshot, Store, Transaction

LAST_BATCH = "last_batch"


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    batch_fn: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Return a writer that runs `batch_fn` on each micro-batch in a transaction.

    Set a trigger and start the writer, or pass it to `run_available_now`.

    The batch ID is committed with the batch's writes, so a batch that Spark replays after a restart is skipped if it
    was already committed, and is otherwise reprocessed against the last committed version.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().notes.get(LAST_BATCH, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} holds batch {last_batch_id}, the stream only {batch_id}; is its checkpoint lost?"
            )
        if batch_id == last_batch_id:
            return
        # Cache the batch so that each use does not read and parse all of its columns again.
        batch_df.persist()
        try:
            with store.transaction() as output:
                batch_fn(batch_df, output)
                output.notes[LAST_BATCH] = batch_id
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(store.root / "_checkpoint")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_messages(
    messages_df: DataFrame, id_col: str, snapshot: Snapshot, table: str
) -> DataFrame:
    """Return the distinct messages whose `id_col` value is not yet in the stored table.

    Message IDs increase over time, so filtering on the batch's ID range lets Parquet skip most stored row groups.
    """
    distinct_df = messages_df.distinct()
    if table not in snapshot:
        return distinct_df
    min_id, max_id, n_messages = messages_df.agg(
        F.min(id_col), F.max(id_col), count("*")
    ).first()
    stored_ids_df = (
        snapshot.read(table).select(id_col).filter(col(id_col).between(min_id, max_id))
    )
    if n_messages <= broadcast_limit(snapshot.spark):
        stored_ids_df = stored_ids_df.join(
            broadcast(messages_df.select(id_col)), id_col, "left_semi"
        )
    return distinct_df.join(stored_ids_df, id_col, "left_anti")


def join_stored_table(
    df: DataFrame,
    batch_df: DataFrame,
    snapshot: Snapshot,
    table: str,
    join_key: str,
    how: str,
) -> DataFrame:
    """Join `df`, derived from `batch_df`, to a table that is unique on `join_key`, reading only the batch's buckets.

    Spark broadcasts the matching rows if they are small enough, and otherwise splits skewed partitions.
    """
    return df.join(
        prepare_for_skew_join(snapshot.rows_for(table, batch_df)), join_key, how
    )
