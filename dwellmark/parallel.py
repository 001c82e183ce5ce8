"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run the jobs in a thread pool and return their results in submission order.

    The threads inherit the caller's job group and scheduler pool. An exception is raised only after
    all jobs have finished, so no writes are still in progress when the caller sees it.
    """
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(with_inherited_properties(job)) for job in jobs]
    return [future.result() for future in futures]
