"""Run a job's independent writes concurrently to improve cluster utilisation."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions in threads and return results in order. Failures are raised after all finish."""
    jvm_session_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")

    def run_in_session(action: Callable[[], object]) -> object:
        # A new thread has no active session and would otherwise use the default configuration.
        jvm_session_cls.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
    return [future.result() for future in futures]
