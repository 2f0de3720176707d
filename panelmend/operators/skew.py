"""Skew detection and skew-aware joins for groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from panelmend.functions.literals import constant

GROUP_LIMIT_SETTING = "spark.panelmend.maxGroupRows"
BROADCAST_LIMIT_SETTING = "spark.panelmend.maxBroadcastRows"
DEFAULT_GROUP_LIMIT = 150_000
DEFAULT_BROADCAST_LIMIT = 500_000

# These limits cap the size of any table with one row per heavy group or per task, so it is safe to broadcast.
MAX_HEAVY_GROUPS = 2**16
MAX_TASKS = 2**16

_BYTES_PER_WEIGHT = 128
_MIN_ROWS_PER_TASK = 2_000
_LARGE_GROUP_DIVISOR = 64
_MAX_ISOLATED_GROUPS = 64
_PARTITION_COUNT_UPPER_BOUND = 2**24


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum weight (see `total_weight`) of a lookup table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def total_weight(df: DataFrame) -> Column:
    """Return an aggregate that bounds both row count and size: each row weighs 1 per 128 bytes, rounded up."""
    return expr(
        f"coalesce(sum(ceil(({_row_size_sql(df.schema)}) / {_BYTES_PER_WEIGHT})), 0)"
    )


def compute_weight(df: DataFrame) -> int:
    """Compute the `total_weight` of `df`. This triggers a scan, so `df` should be materialized or cached."""
    return df.agg(total_weight(df)).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    return compute_weight(df) <= broadcast_limit(df.sparkSession)


def task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = DEFAULT_GROUP_LIMIT
) -> int:
    """Return a task count that fits each task's rows in memory, in waves using every core unless the input is tiny."""
    tasks_per_wave = max(
        2, min(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK)
    )
    return min(
        tasks_per_wave * max(1, ceil(n_rows / (tasks_per_wave * rows_per_task))),
        MAX_TASKS,
    )


def ensure_parallelism(scan_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file scan if it has too few splits to keep the cores busy. Use before expensive per-row work."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_splits = scan_df.select(unique_key).rdd.getNumPartitions()
    return (
        scan_df.repartition(n_cores, unique_key) if 2 * n_splits <= n_cores else scan_df
    )


@dataclass(frozen=True)
class GroupSizeStats:
    """A table's row count and its largest group sizes, keyed by hash. Only `heavy` groups exceed the group limit."""

    group_hash: Column
    n_rows: int
    heavy: dict[int, int]
    sizable: dict[int, int]

    @property
    def n_heavy_rows(self) -> int:
        return sum(self.heavy.values())

    @property
    def n_light_rows(self) -> int:
        return self.n_rows - self.n_heavy_rows

    @cached_property
    def is_heavy(self) -> Column:
        return self.group_hash.isin(*self.heavy) if self.heavy else lit(False)

    def deal_light_groups(self, df: DataFrame, output_column: str) -> DataFrame:
        """Return the rows of light groups, repartitioned by a new integer column that is constant within a group.

        A group that fills at least half a task is isolated in one of the first tasks, so it is not a straggler.
        """
        rows_per_task = max(1, self.n_light_rows) / task_count(
            df.sparkSession, self.n_light_rows
        )
        isolated = {
            group: n
            for group, n in islice(self.sizable.items(), _MAX_ISOLATED_GROUPS)
            if 2 * n >= rows_per_task
        }
        n_shared_tasks = max(
            1, round((self.n_light_rows - sum(isolated.values())) / rows_per_task)
        )
        n_tasks = len(isolated) + n_shared_tasks
        task_id = len(isolated) + pmod(self.group_hash, n_shared_tasks)
        if isolated:
            position = array_position(
                constant(list(isolated), "array<bigint>"), self.group_hash
            )
            task_id = when(position > 0, position - 1).otherwise(task_id)
        # Spark partitions by this key modulo n_tasks. The quotient lets sorts distinguish groups cheaply.
        partition_key = task_id + n_tasks * pmod(
            shiftright(self.group_hash, 32), 2**31 // n_tasks
        )
        light_df = df.filter(~self.is_heavy) if self.heavy else df
        return light_df.withColumn(
            output_column, partition_key.cast("int")
        ).repartitionById(n_tasks, output_column)


def collect_group_sizes(df: DataFrame, group_hash: Column) -> GroupSizeStats:
    """Count the rows per group with map-side partial aggregation, and collect the sizes of the largest groups.

    If more than MAX_HEAVY_GROUPS exceed the group limit, each remaining group holds less than 1 / MAX_HEAVY_GROUPS
    of the table. That is no more than one task's share, so they can safely be treated as light.
    """
    limit = group_limit(df.sparkSession)
    # The rollup row with a null group holds the total row count.
    sizes_df = df.select(group_hash.alias("group")).rollup("group").count()
    large_groups_df = sizes_df.filter(
        f"group IS NULL OR count > {limit // _LARGE_GROUP_DIVISOR}"
    )
    top_counts = (
        large_groups_df.orderBy(desc("count")).limit(MAX_HEAVY_GROUPS + 1).collect()
    )
    group_sizes = [(group, n) for group, n in top_counts if group is not None]
    return GroupSizeStats(
        group_hash,
        n_rows=max((n for _, n in top_counts), default=0),
        heavy={group: n for group, n in group_sizes if n > limit},
        sizable={group: n for group, n in group_sizes if n <= limit},
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys with a DataFrame that may be skewed.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. The coalesce
    hides the aggregate's existing partitioning from the planner, which forces that shuffle.
    """
    return aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `fact_df` to a `lookup_df` that is unique on `keys` and has the same key types.

    Neither side is shuffled if the lookup table's known `weight` is within the broadcast limit, or if both the fact
    keys and their matching lookup rows are. Otherwise, fact rows with heavy keys are joined separately to just those
    keys' lookup rows, broadcast where possible, and the rest use a regular join.
    """
    keys = list(keys)
    limit = broadcast_limit(fact_df.sparkSession)
    if weight is not None and weight <= limit:
        return fact_df.join(broadcast(lookup_df), keys, how)
    size_stats = collect_group_sizes(fact_df, xxhash64(*keys))
    if size_stats.n_rows <= limit and fits_broadcast(fact_df.select(keys)):
        pruned_df = lookup_df.join(broadcast(fact_df.select(keys)), keys, "left_semi")
        if fits_broadcast(pruned_df):
            return fact_df.join(broadcast(pruned_df), keys, how)
    if not size_stats.heavy:
        return fact_df.join(lookup_df, keys, how)
    pruned_df = lookup_df.filter(size_stats.is_heavy)
    pruned_df = (
        broadcast(pruned_df)
        if compute_weight(pruned_df) <= max(limit, MAX_HEAVY_GROUPS)
        else prepare_for_skew_join(pruned_df)
    )
    heavy_df = fact_df.filter(size_stats.is_heavy).join(pruned_df, keys, how)
    return (
        fact_df.filter(~size_stats.is_heavy)
        .join(lookup_df, keys, how)
        .unionByName(heavy_df)
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    terms = [f"{8 * len(schema)}L"]
    for field in schema:
        column = f"{prefix}`{field.name}`"
        match field.dataType:
            case StructType():
                terms.append(_row_size_sql(field.dataType, f"{column}."))
            case StringType() | BinaryType():
                terms.append(f"coalesce(octet_length({column}), 0)")
            case ArrayType() | MapType():
                terms.append(
                    f"coalesce(octet_length(to_json({column})) + 8 * size({column}), 0)"
                )
    return " + ".join(terms)
