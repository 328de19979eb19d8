"""Submit independent model fits to the cluster concurrently.

A tree fit is a long sequence of short Spark jobs, so a single fit leaves most executors idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Default number of fits, or other job sequences, to submit concurrently.
CONCURRENT_FITS = 10
_QUEUED_TASKS_PER_CORE = 5


def max_concurrent_fits(vectors: DataFrame, limit: int = CONCURRENT_FITS) -> int:
    """Return how many concurrent fits on this data saturate the cluster, capped at ``limit``.

    Each running fit caches its own copy of the data, so additional fits would only use memory. Two
    are always worthwhile, as one can run its tasks while the other prepares its next job.
    """
    target_tasks = (
        _QUEUED_TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    return min(limit, max(2, target_tasks // max(1, vectors.rdd.getNumPartitions())))


def side_by_side(
    spark: SparkSession,
    func: Callable,
    items: Sequence,
    max_workers: int = CONCURRENT_FITS,
) -> list:
    """Apply ``func`` to each item in a thread pool, submitting and returning in input order.

    The threads only submit jobs. They inherit the caller's job group, so cancelling it stops them.
    After a failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
