"""Helpers for Spark session setup, checkpointing and running independent actions concurrently."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postsignal.sources import files
from postsignal.sources.tables import store

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_ACTIONS = 8

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName("postsignal").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is required on a cluster; a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="postsignal-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that reads of a wide table benefit from column pruning."""
    return store(df, scratch_folder(df.sparkSession, prefix))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # A package loaded from an archive was already distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_defaults(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``config`` entries that are not already set on the session."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, config[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
