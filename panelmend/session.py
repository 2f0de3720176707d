"""SparkSession factories for the CLI and tests. Every job also accepts a user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every Column operation dominates the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cleaning plan compiles about 70 classes. With the default of 100 entries, every micro-batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one using the `spark-submit` master and resources (local by default)."""
    builder = SparkSession.builder.appName("panelmend").config(map=_COMMON_SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session sized for a single machine."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("panelmend")
    return builder.config(
        map={**_COMMON_SPARK_CONF, **resource_conf, **(settings or {})}
    ).getOrCreate()
