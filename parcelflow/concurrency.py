"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so that short ones do not underutilise the cluster.

    Waits for all actions to finish, then returns their results in order or raises the exception
    of the first failed action in argument order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
