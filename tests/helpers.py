"""Test helpers for building and comparing DataFrames and temporarily overriding Spark configuration."""

import csv
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from panelmend.functions.literals import create_literal_df
from panelmend.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from panelmend.plans.schema import CLASSES, PROBABILITY_COLUMNS
from panelmend.sources.storage import PathLike
from panelmend.sql_statements import load_statement


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_table_paths(spark: SparkSession, group_limit: int = 40):
    """Force small tables through the code paths for skewed groups and lookup tables too large to broadcast."""
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(spark, {GROUP_LIMIT_SETTING: group_limit, **no_broadcast_conf})


def create_df(spark: SparkSession, rows: Iterable[Iterable], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def run_reference_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(load_statement(query_name))
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    columns, expected = run_reference_sql(query_name, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal in any order, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row} !=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_valid_probabilities(scores_df: DataFrame) -> None:
    for *probabilities, predicted in scores_df.select(
        *PROBABILITY_COLUMNS, "predicted"
    ).collect():
        assert min(probabilities) >= 0 and math.isclose(sum(probabilities), 1)
        assert predicted == CLASSES[probabilities.index(max(probabilities))]


def accuracy_over_baseline(actual_and_predicted: DataFrame | Iterable) -> float:
    """Return the accuracy on the labelled rows minus the majority-class baseline accuracy."""
    pairs = [pair for pair in _sorted_rows(actual_and_predicted) if pair[0] in CLASSES]
    majority_count = max(Counter(actual for actual, _ in pairs).values())
    return (
        sum(actual == predicted for actual, predicted in pairs) - majority_count
    ) / len(pairs)


def read_csv_records(folder: PathLike, header: str) -> list[list[str]]:
    """Read exported records with the standard library's CSV reader. Every file must start with `header`."""
    records = []
    for path in Path(str(folder).removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert file.readline() == f"{header}\n"
            records += csv.reader(file)
    return records


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs started inside the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def count_rows_read(spark: SparkSession, job_ids: Iterable[int]) -> int:
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_ids))


def count_shuffle_bytes(spark: SparkSession, job_ids: Iterable[int]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _get_stages(spark, job_ids))


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached RDD blocks, as if every executor had been lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    shuffle_ids = spark_env.mapOutputTracker().shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        status = spark_env.mapOutputTracker().shuffleStatuses().get(shuffle_ids.next())
        if status.isDefined():
            status.get().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_stages(spark: SparkSession, job_ids: Iterable[int]) -> list:
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }
    return [
        spark.sparkContext._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
    ]


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
