"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run the jobs concurrently in the caller's job group. Wait for all to finish before raising any failure."""
    if len(jobs) == 1:
        jobs[0]()
        return
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
