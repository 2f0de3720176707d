"""Restore a folder of text files that was archived as a table of lines."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, expr, sort_array, struct

from panelmend.sources.storage import Location, ManagedFolder, PathLike

_LINES_PER_CHUNK = 4_096


def restore_files(lines_df: DataFrame, folder: PathLike) -> None:
    """Write one file per file_name into `folder`, with its line_text values LF-terminated and ordered by line_no.

    Each file is moved to its final name only once complete, and existing files are never overwritten. On HDFS and
    mounted file systems, a large file is sorted and written in parts by many tasks. An object store allows only one
    writer per file, so the lines are first sorted into chunks in parallel and then shuffled to that writer.
    """
    spark = lines_df.sparkSession
    target = Location(spark, folder)
    staging_folder = ManagedFolder(spark, target, "_restoring")
    if target.can_concatenate():
        partitioned_df = lines_df.repartitionByRange("file_name", "line_no")
    else:
        partitioned_df = _concat_lines_into_chunks(lines_df).repartition("file_name")
    try:
        (
            partitioned_df.sortWithinPartitions("file_name", "line_no")
            .select("file_name", "line_text")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_name")
            .text(str(staging_folder), compression="none", lineSep="\n")
        )
        subfolders = staging_folder.folder_names()
        files = Location.concatenate(
            [(staging_folder / subfolder).part_files() for subfolder in subfolders]
        )
        for subfolder, file in zip(subfolders, files, strict=True):
            file.move_to(target / unquote(subfolder.removeprefix("file_name=")))
    finally:
        staging_folder.remove()


def _concat_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    chunks = lines_df.groupBy(
        "file_name", expr(f"line_no div {_LINES_PER_CHUNK}").alias("run")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return chunks.agg(
        array_join(sorted_lines, "\n").alias("line_text")
    ).withColumnRenamed("run", "line_no")
