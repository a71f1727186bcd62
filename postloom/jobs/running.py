"""Retry job steps and run independent steps concurrently."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and initial delay for retrying a failed step with exponential backoff."""

    retries: int = 3
    wait_seconds: float = 5

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run an idempotent `step` and return its result, or raise once retries are exhausted."""
        for attempt in range(self.retries):
            try:
                return step()
            except Exception:
                logger.warning(
                    "Step '%s' failed and is tried again", name, exc_info=True
                )
                time.sleep(self.wait_seconds * 2**attempt)
        return step()


@contextmanager
def alongside(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run `steps` concurrently with the block so small Spark jobs don't leave the cluster idle.

    Exiting the block waits for all steps and raises the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
        for future in futures:
            future.result()
