"""Replay stored data as a stream, to backfill or test a streaming job."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from panelmend.operators.digests import compute_digest
from panelmend.operators.skew import task_count
from panelmend.sources.scratch import scratch_scope, stage
from panelmend.sources.storage import Location, ManagedFolder
from panelmend.sources.store import Store

INBOX = "inbox"
REPLAY_BATCHES = 3


def replay_as_stream(
    df: DataFrame, order_col: str, store: Store, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return `df` as a stream of about `n_batches` micro-batches, ordered by `order_col`.

    The stream's source files are persisted in the store. A restarted job resumes from them and then receives any rows
    added since. The stream is append-only, so updated or deleted rows raise an error.
    """
    if INBOX in store.snapshot():
        _append_new_rows(df, order_col, store.snapshot().folder(INBOX), n_batches)
    else:
        with store.transaction() as txn:
            _write_ordered_batches(
                df, order_col, txn.replace_folder(INBOX), n_batches, n_earlier=0
            )
    inbox = store.snapshot().folder(INBOX)
    files_per_batch = ceil(len(inbox.part_files()) / n_batches)
    return (
        store.spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(inbox))
    )


def _append_new_rows(
    df: DataFrame, order_col: str, inbox: Location, n_batches: int
) -> None:
    existing_df = df.sparkSession.read.schema(df.schema).parquet(str(inbox))
    current_digest = compute_digest(df)
    existing_digest = compute_digest(existing_df)
    if current_digest == existing_digest:
        return
    with scratch_scope():
        new_df = stage(df.exceptAll(existing_df), "added-rows")
        if n_missing := existing_digest.n_rows + new_df.count() - current_digest.n_rows:
            raise ValueError(
                f"{n_missing} rows have changed or gone since they reached {inbox}; use a new output folder"
            )
        staging_dir = ManagedFolder(df.sparkSession, inbox, "_arriving")
        try:
            for file in _write_ordered_batches(
                new_df,
                order_col,
                staging_dir,
                n_batches,
                n_earlier=len(inbox.part_files()),
            ):
                file.move_to(inbox / file.name)
        finally:
            staging_dir.remove()


def _write_ordered_batches(
    df: DataFrame, order_col: str, folder: Location, n_batches: int, n_earlier: int
) -> list[Location]:
    n_files = n_batches * task_count(df.sparkSession, df.count() // n_batches)
    # Salt with a unique id so that a heavily redelivered message can be spread across many files.
    salted_df = df.withColumn("_copy", monotonically_increasing_id())
    salted_df.repartitionByRange(n_files, order_col, "_copy").drop(
        "_copy"
    ).write.parquet(str(folder))
    files = folder.part_files()
    # The file source reads the oldest files first, so assign increasing modification times.
    for mtime_seconds, file in enumerate(files, start=n_earlier + 1):
        file.set_modified(1_000 * mtime_seconds)
    return files
