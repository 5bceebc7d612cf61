"""SparkSession setup, temporary config overrides and concurrent job execution."""

import contextvars
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of devices, so keep it off-heap and checkpoint it incrementally.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and iterative jobs rerun the same plans, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of every expression would add latency to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides_lock = threading.Lock()
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}


def build_session(job_name: str) -> SparkSession:
    """Get or create the session for a CLI job. The master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(f"skirmish-{job_name}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. The last thread to exit restores the original value."""
    override_key = (id(spark), name)
    with _overrides_lock:
        ref_count, original = _overrides.get(override_key) or (
            0,
            spark.conf.get(name, None),
        )
        _overrides[override_key] = (ref_count + 1, original)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop(override_key)
            if ref_count > 1:
                _overrides[override_key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


def run_in_parallel[R](spark: SparkSession, **jobs: Callable[[], R]) -> dict[str, R]:
    """Run independent Spark jobs concurrently and return their results by name.

    Waits for all jobs to finish before returning or raising.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(contextvars.copy_context().run, make_inheritable(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
