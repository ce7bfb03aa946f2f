"""Intermediate results, kept in the folder that the cluster shares under ``spark.checkpoint.dir``.

Unlike a cache, a result written there outlives any executor, so row numbers and iterations never have to be redone.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources.files import OwnFolder

# Parquet writer options that efficiently compress ascending IDs and keys with a common prefix.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


@cache
def _get_local_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="tillmart-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def get_shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return _get_local_folder()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _application_folders:
        folder = OwnFolder(spark, parent, "tillmart")
        folder.remove_on_exit()
        _application_folders[app_id, parent] = str(folder)
    return _application_folders[app_id, parent]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized in this block on exit, so that long-running jobs don't accumulate files."""
    folder = OwnFolder(spark, _get_application_folder(spark), "scope")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet with ``options`` and return a DataFrame that reads the files back.

    This truncates the lineage, freezes nondeterministic values and gives the optimizer accurate size statistics.
    """
    return _written(
        rows, f"{_get_current_folder(rows.sparkSession)}/rows-{uuid4().hex}", **options
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._latest: OwnFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, which invalidates the previous call's result."""
        folder = OwnFolder(
            rows.sparkSession, _get_current_folder(rows.sparkSession), "step"
        )
        checkpoint_df = _written(rows, str(folder))
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpoint_df


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(spark)


def _written(rows: DataFrame, path: str, **options: str) -> DataFrame:
    # Dictionary encoding costs more than it saves for data that is read only once or twice.
    rows.write.option("parquet.enable.dictionary", "false").options(**options).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
