"""Readers for the jobs' input tables, each stored in the data folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.sources.line_archive import restore_files
from panelmend.sources.scratch import allocate_scratch_folder
from panelmend.sources.storage import Location


def credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the credit records: the raw fields and a unique row_no that gives the arrival order."""
    return _table(spark, data_dir, "credit_records")


def credit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of inserts and updates: feed_no, sent_at and the raw fields. A repeated feed_no is a redelivery."""
    return _table(spark, data_dir, "credit_feed")


def outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external scorecard results: a unique score_no, row_no, scorer, scored_at and one probability per class."""
    return _table(spark, data_dir, "outside_scores")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-user measurements: event_id, ts, user_id and value."""
    return _table(spark, data_dir, "events")


def credit_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of an archived delivery folder: file_name, line_no and line_text."""
    return _table(spark, data_dir, "credit_file_lines")


def restore_archived_files(spark: SparkSession, data_dir: str) -> Location:
    """Restore the archived delivery's files to a scratch folder, and return its location."""
    folder = allocate_scratch_folder(spark, "delivery")
    restore_files(credit_file_lines(spark, data_dir), folder)
    return folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
