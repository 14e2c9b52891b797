"""Utilities for creating, configuring and using a Spark session."""

from __future__ import annotations

import gc
import io
import socket
import sys
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from clipworks import storage
from clipworks.workspace import new_temp_path

# Jobs run long sequences of queries, so enlarge the codegen cache and disable Python call site
# capture for column expressions. Unattended jobs do not need the Spark UI either. These settings
# can only be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Return gradients directly with the task result to avoid a separate fetch.
    "spark.task.maxDirectResultSize": "8m",
    # Let workers reuse freed arrays of a few megabytes. glibc would otherwise unmap them, causing page faults.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(16 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}
# Unix domain sockets avoid a 40 ms TCP delayed ACK on every Python task. The socket path must be short.
if hasattr(socket, "AF_UNIX"):
    STARTUP_SETTINGS["spark.python.unix.domain.socket.enabled"] = "true"
    STARTUP_SETTINGS["spark.python.unix.domain.socket.dir"] = "/tmp"
# Without concurrent writers, Spark sorts each task's rows by output partition, which would spill all pixel data.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Spark's default batch sizes are too large for megabyte-sized rows.
_LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Just under the 32 MB limit above which glibc always unmaps a freed block.
_RETAINED_BLOCK_BYTES = 31 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the ``settings`` that the user has not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def create_session(app_name: str = "clipworks") -> SparkSession:
    """Create a session for unattended jobs. Cluster size, memory and the shared directory come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    _apply_default_settings(spark, CONCURRENT_WRITER_SETTINGS)
    return spark


def configure_for_large_rows(spark: SparkSession) -> None:
    """Reduce the session's batch sizes to suit media rows, unless the user has already set them.

    DataFrames are evaluated lazily, so these settings cannot be scoped to a ``with`` block.
    """
    _apply_default_settings(spark, _LARGE_ROW_SETTINGS)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values that the user has set."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], None]]:
    """Yield a function that waits for the previous action to finish, then starts a new one in a background thread.

    An action's exception is raised on the next submission or on exit, which always waits for the last action.
    """
    with ThreadPoolExecutor(1) as pool:
        last_future = pool.submit(lambda: None)

        def submit(action: Callable[[], Any]) -> None:
            nonlocal last_future
            last_future.result()
            last_future = pool.submit(inheritable_thread_target(spark)(action))

        yield submit
        last_future.result()


@lru_cache(maxsize=1)
def _freeze_imports(n_modules: int) -> None:
    gc.unfreeze()
    gc.collect()
    gc.freeze()


@lru_cache(maxsize=1)
def keep_freed_memory() -> None:
    """Let this process reuse the memory of freed arrays, which glibc would otherwise unmap and fault in again.

    glibc raises its mmap threshold to the largest block freed so far, so this needs no startup configuration.
    """
    bytes(_RETAINED_BLOCK_BYTES)


def tune_worker_memory() -> None:
    """Exclude imported libraries from garbage collection. Call this at the start of a task.

    A Python worker collects garbage after every task, and traversing the libraries takes longer than a short task.
    """
    keep_freed_memory()
    _freeze_imports(len(sys.modules))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application.

    Does nothing if the package was itself loaded from an archive passed to ``--py-files``.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{new_temp_path(spark, package_dir.name)}.zip"
        storage.write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(app_id)
