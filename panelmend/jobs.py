"""Job discovery and execution. A job is a public function whose first parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelmend import plans, streaming
from panelmend.plans import inputs
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def run_job(
    job: Job, spark: SparkSession, data_dir: str, output_dir: PathLike
) -> DataFrame:
    """Run a job. Unless it writes its own output, save the result in `output_dir` as a table named after the job."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    with Store(spark, output_dir).transaction() as transaction:
        return transaction.replace(job.__name__, job(spark, data_dir))


def _is_job(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith("_")
        or member.__module__ == inputs.__name__
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
