"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], _Result]], max_workers: int = 8
) -> list[_Result]:
    """Run jobs in a thread pool and return results in input order. Errors are raised only after all jobs finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
