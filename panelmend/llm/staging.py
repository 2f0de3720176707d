"""Materialize a long job's intermediate results to shared storage and free the disk space used by earlier steps."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelmend.sources.scratch import allocate_scratch_folder, scratch_scope
from panelmend.sources.storage import Location

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` and read it back. The result survives executor loss, so shuffle files can be deleted immediately."""
    return _write_and_read(df, allocate_scratch_folder(df.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it staged."""
    folder = allocate_scratch_folder(spark, "outcome")
    with scratch_scope():
        return _write_and_read(build(), folder)


def with_shuffle_join_hint(texts: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark might broadcast staged arrays by their on-disk size, which does not bound memory."""
    return texts.hint("merge")


def _write_and_read(df: DataFrame, folder: Location) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(str(folder), compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(str(folder))
