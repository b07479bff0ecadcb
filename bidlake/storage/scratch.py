"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives any executor, which a cache does not. Only on a single
machine, and only if the session names no folder, is the temporary folder used instead.
"""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bidlake.storage.location import Location

_RUN_ID = uuid.uuid4().hex
_owner: ContextVar[Location | None] = ContextVar("owner", default=None)
_exit_cleanup_paths: set[str] = set()


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared scratch directory."""
    return _scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique directory path under ``parent`` and delete it on exit."""
    folder = parent / f"tmp-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def workspace(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a :func:`temporary_folder` under the shared scratch directory."""
    return temporary_folder(_scratch_root(spark))


@contextmanager
def owning_tables(spark: SparkSession) -> Iterator[None]:
    """Scope the scratch tables created by this thread to the ``with`` block, deleting them on exit."""
    with workspace(spark) as folder:
        token = _owner.set(folder)
        try:
            yield
        finally:
            _owner.reset(token)


def table_folder(spark: SparkSession) -> Location:
    """Return a scratch table path, deleted when the enclosing :func:`owning_tables` block or the application exits."""
    scope_dir = _owner.get()
    if scope_dir is None:
        scope_dir = _scratch_root(spark) / f"tables-{_process_id()}"
        if scope_dir.path not in _exit_cleanup_paths:
            scope_dir.file_system.mkdirs(scope_dir.hadoop_path)
            scope_dir.file_system.deleteOnExit(scope_dir.hadoop_path)
            _exit_cleanup_paths.add(scope_dir.path)
    return Location(spark, scope_dir.path, scope_dir) / uuid.uuid4().hex


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. ``folder`` defaults to a new :func:`table_folder`."""
    folder = folder or table_folder(df.sparkSession)
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def _scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = Path(tempfile.gettempdir(), f"bidlake-{_process_id()}").as_uri()
    return Location(spark, root)


def _process_id() -> str:
    """Return an ID unique to this process. The PID distinguishes forked processes, which share the run ID."""
    return f"{_RUN_ID}-{os.getpid()}"
