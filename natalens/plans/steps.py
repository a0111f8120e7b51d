"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Part, Result](
    spark: SparkSession, step: Callable[[Part], Result], parts: Collection[Part]
) -> list[Result]:
    """Run ``step`` on each part concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(parts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), part) for part in parts
        ]
        return [future.result() for future in futures]
