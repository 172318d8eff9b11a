"""Helpers for running independent job steps concurrently and retrying failed steps."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120.0

Result = TypeVar("Result")


class InputError(ValueError):
    """A non-retryable error caused by invalid job input."""


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def try_once(name: str, step: Callable[[], Result]) -> Result:
    """Run a step without retrying."""
    log.debug("%s", name)
    return step()


def retry_once(
    name: str, step: Callable[[], Result], delay_seconds: float = 0.0
) -> Result:
    """Run an idempotent step, retrying once except on ``InputError``. A second failure is raised."""
    try:
        return step()
    except InputError:
        raise
    except Exception:
        log.warning(
            "%s failed; trying once more in %g s", name, delay_seconds, exc_info=True
        )
    time.sleep(delay_seconds)
    return step()
