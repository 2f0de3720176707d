"""Ingestion jobs for a delivery: a folder of monthly credit CSV files, some of which may be malformed."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from panelmend.plans import inputs
from panelmend.plans.cleaning import clean
from panelmend.plans.schema import PARSED_FIELDS, RAW_FIELDS, RAW_HEADERS
from panelmend.sources.csv_folder import (
    ACCEPTED,
    IGNORED,
    MISSING_COLUMNS,
    UNREADABLE,
    WRONG_COUNT,
    CsvFolder,
)
from panelmend.sources.scratch import scratch_scope, stage
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction

log = logging.getLogger(__name__)

FILES = "files"
LOADED = "loaded"
FILE_VERDICTS = "file_verdicts"
CLEANED_FILES = "cleaned_files"
RECORD_KEY = ("file_name", "record_no")

_REJECTION_REASONS = {
    IGNORED: "its name does not end in .csv",
    UNREADABLE: "it has no header, an unclosed quote or a line with too many fields",
    WRONG_COUNT: f"it has {{n_columns}} columns instead of {len(RAW_FIELDS)}",
    MISSING_COLUMNS: "it lacks the columns {missing}",
}


def report_files(files_df: DataFrame) -> int:
    """Log the reason for each rejected file and the accepted totals, and return the number of accepted records."""
    is_accepted = col("status") == ACCEPTED
    for file in files_df.filter(~is_accepted).toLocalIterator():
        log.warning(
            "Refused %s (%s): %s", file.file_name, file.status, _rejection_reason(file)
        )
    n_files, n_records = (
        files_df.filter(is_accepted)
        .agg(count("*"), zeroifnull(F.sum("n_rows")))
        .first()
    )
    log.info("Accepted %d files with %d rows", n_files, n_records)
    return n_records


def strip_personal_fields(records_df: DataFrame) -> DataFrame:
    """Select only the columns needed for cleaning, and stage them so the CSV is parsed once for all passes."""
    return stage(records_df.select(*RECORD_KEY, *PARSED_FIELDS), "records")


def load_delivery(input_dir: PathLike, txn: Transaction) -> int:
    """Write validation results to the `files` table and accepted records to `loaded`, and return the record count."""
    delivery = CsvFolder(txn.spark, input_dir, RAW_HEADERS).load()
    n_records = report_files(txn.replace(FILES, delivery.files))
    txn.replace(LOADED, delivery.records)
    log.info("Read %d rows and %d columns", n_records, len(RAW_FIELDS))
    return n_records


def clean_delivery_by_file(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike | None = None,
    is_complete: bool = False,
) -> DataFrame:
    """Clean each accepted file as a separate dataset, and upsert the result into the `cleaned_files` table.

    Each file replaces the existing rows with its file name, and a rejected file deletes them. Rows from other files
    are retained unless `is_complete` is set, so a corrected file can be redelivered on its own. The `file_verdicts`
    table is also upserted by file name, and reset when `is_complete` is set.
    """
    with Store(spark, output_dir).transaction() as txn:
        if is_complete:
            txn.forget(FILE_VERDICTS, CLEANED_FILES)
        delivery = CsvFolder(spark, input_dir, RAW_HEADERS).load()
        files_df = stage(delivery.files, "files")
        n_records = report_files(files_df)
        txn.upsert(FILE_VERDICTS, files_df, ["file_name"])
        records_df = strip_personal_fields(delivery.records)
        cleaned_df = clean(
            records_df, order=["record_no"], keep=RECORD_KEY, data_set=["file_name"]
        )
        if CLEANED_FILES in txn:
            cleaned_df = stage(cleaned_df, "cleaned")
            txn.upsert(CLEANED_FILES, cleaned_df, ["file_name"], remove=files_df)
        else:
            cleaned_df = txn.replace_keyed(
                CLEANED_FILES, cleaned_df, ["file_name"], n_records
            )
        for file_name, n_rows in (
            cleaned_df.groupBy("file_name").count().toLocalIterator()
        ):
            log.info("%s has %d rows after cleaning", file_name, n_rows)
    return txn.read(CLEANED_FILES)


def validate_credit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in the archived delivery against the raw schema, and return its shape or rejection reason."""
    return CsvFolder(
        spark, inputs.restore_archived_files(spark, data_dir), RAW_HEADERS
    ).validate()


def load_credit_files(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Load the archived delivery into one validated raw table, overwriting any previous load."""
    with Store(spark, output_dir).transaction() as txn:
        txn.notes["loaded_rows"] = load_delivery(
            inputs.restore_archived_files(spark, data_dir), txn
        )
    return txn.read(LOADED)


def clean_credit_files(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Load and clean the archived delivery in one run, treating each file as a separate dataset."""
    with scratch_scope():
        return clean_delivery_by_file(
            spark,
            inputs.restore_archived_files(spark, data_dir),
            output_dir,
            is_complete=True,
        )


def _rejection_reason(file: Row) -> str:
    return _REJECTION_REASONS[file.status].format(**file.asDict())
