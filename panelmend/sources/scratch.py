"""Stage intermediate tables in the cluster's shared folder to truncate lineage and survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from panelmend.sources.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder that every node in the cluster can read and write."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_root().name


def allocate_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique path in the shared folder, for results that have no caller-specified output path."""
    return ManagedFolder(spark, get_shared_root(spark), prefix)


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique temporary path, deleted when the enclosing `scratch_scope` ends or, without one, at exit."""
    folder = allocate_folder(spark, prefix)
    if (folders := _scope.get()) is None:
        atexit.register(_remove_if_reachable, folder)
    else:
        folders.append(folder)
    return folder


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to Parquet and read it back, so later passes avoid recomputation and can prune columns."""
    folder = str(allocate_scratch_folder(df.sparkSession, prefix))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block when it exits. Results must be written elsewhere by then."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _remove_if_reachable(folder: ManagedFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="panelmend-", ignore_cleanup_errors=True)
