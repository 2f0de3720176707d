"""Streaming ingestion of CSV files from a landing directory."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from panelmend.operators.digests import checksum
from panelmend.plans import inputs
from panelmend.plans.deliveries import FILES, LOADED, report_files
from panelmend.plans.schema import RAW_HEADERS
from panelmend.sources.csv_folder import (
    CsvFolder,
    create_file_name_df,
    decoded_input_file_name,
)
from panelmend.sources.line_archive import restore_files
from panelmend.sources.storage import Location, PathLike
from panelmend.sources.store import Store, Transaction
from panelmend.streaming.batches import LAST_BATCH, commit_each_batch, run_available_now
from panelmend.streaming.replay import INBOX

_FILE_LOADING_JOB = "loading of arriving files"
_CHECKSUMS = "archived_files"
# Load files regardless of modification time, and never evict their names from the seen-files cache.
_MAX_FILE_AGE = "36500d"


def load_arriving_files(
    input_dir: PathLike, store: Store, files_per_batch: int = 1_000
) -> DataStreamWriter:
    """Append each new file's validation status to the `files` table and, if it is accepted, its records to `loaded`.

    Files must appear atomically, via a rename or an object store upload. The stream contains only file names; each
    micro-batch then reads its files with the regular batch loader, in parallel blocks.

    Spark's file source skips empty files and names that start with "." or "_". Every trigger (once a minute by default)
    therefore runs a micro-batch even if that source has no new data, and checks the directory listing for such files.
    """
    spark = store.spark
    folder = Location(store.spark, input_dir)
    file_name_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .load(str(folder))
        .select(decoded_input_file_name().alias("file_name"))
    )
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def load_batch(batch_df: DataFrame, txn: Transaction) -> None:
        if LAST_BATCH not in txn.notes:
            txn.forget(FILES, LOADED)
        skipped_files = [
            name
            for name, size in folder.file_sizes().items()
            if not size or name.startswith((".", "_"))
        ]
        # Deduplicate, since the file source also repeats names if one of them contains a glob character.
        file_names_df = (
            batch_df.dropna()
            .union(create_file_name_df(spark, skipped_files))
            .distinct()
        )
        if FILES in txn:
            file_names_df = file_names_df.join(
                txn.read(FILES), "file_name", "left_anti"
            )
        new_files = [row.file_name for row in file_names_df.collect()]
        if new_files or FILES not in txn:
            delivery = CsvFolder(spark, folder, RAW_HEADERS, new_files).load()
            report_files(txn.append(FILES, delivery.files))
            txn.append(LOADED, delivery.records)

    heartbeat_stream = rate_stream.select(lit(None).cast("string"))
    return commit_each_batch(
        file_name_stream.union(heartbeat_stream),
        store.owned_by(_FILE_LOADING_JOB),
        load_batch,
    ).trigger(processingTime="1 minute")


def stream_load_files(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Stream the archived files in two micro-batches and return the `loaded` table.

    A rerun loads only the files added to the archive since, and raises if an earlier file was changed or removed.
    """
    store = Store(spark, output_dir).owned_by(_FILE_LOADING_JOB)
    lines_df = inputs.credit_file_lines(spark, data_dir)
    previous_snapshot = store.snapshot()
    with store.transaction() as txn:
        checksums_df = txn.replace(
            _CHECKSUMS,
            lines_df.groupBy("file_name").agg(checksum(lines_df).alias("checksum")),
        )
        if _CHECKSUMS in previous_snapshot and (
            changed := previous_snapshot.read(_CHECKSUMS).subtract(checksums_df).first()
        ):
            raise ValueError(
                f"{changed.file_name} has changed or gone since it was loaded; use a new output folder"
            )
        inbox = txn.folder(INBOX) if INBOX in txn else txn.replace_folder(INBOX)
    if restored_files := inbox.file_names():
        lines_df = lines_df.join(
            create_file_name_df(spark, restored_files), "file_name", "left_anti"
        )
    restore_files(lines_df, inbox)
    run_available_now(
        load_arriving_files(
            inbox, store, files_per_batch=max(1, ceil(len(inbox.file_names()) / 2))
        )
    )
    return store.read(LOADED)
