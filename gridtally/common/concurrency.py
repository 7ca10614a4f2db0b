"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, *steps: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run the steps concurrently, so small jobs can use cores left idle by large ones.

    Returns results in input order. Exceptions are raised only after all steps have finished.
    ``at_once`` sets the maximum concurrency.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
