"""Helpers for running independent writes concurrently and retrying failed writes."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately: every thread needs its own copy of the job group and other local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, write: Callable[[], object]) -> Iterator[None]:
    """Run a write in the background and wait for it on exit. The `with` block must not depend on the write."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(write)
        )
        yield
        future.result()


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plans and stack traces that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def with_retries(
    write: Callable[[], None], max_attempts: int = 3, delay_seconds: float = 1.0
) -> None:
    """Run an idempotent write, retrying on failure. If all attempts fail, raise the last error."""
    for attempt in range(1, max_attempts):
        try:
            write()
            return
        except Exception:
            log.warning(
                "Attempt %d of %d failed; trying again.",
                attempt,
                max_attempts,
                exc_info=True,
            )
            time.sleep(delay_seconds)
    write()
