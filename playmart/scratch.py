"""Intermediate tables, written to shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import UniqueDirectory
from playmart.session import is_single_process

_unscoped_folders: list[UniqueDirectory] = []
_scope_folders: ContextVar[list[UniqueDirectory]] = ContextVar(
    "scope_folders", default=_unscoped_folders
)


@atexit.register
def _remove_unscoped_folders() -> None:
    with suppress(Py4JError, OSError):
        for folder in _unscoped_folders:
            folder.remove()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique scratch path. If ``lasting`` is set, it is retained after the current scope exits."""
    folder = UniqueDirectory(spark, scratch_root(spark), f"playmart-{label}")
    (_unscoped_folders if lasting else _scope_folders.get()).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Directories created outside any scope are kept until process exit, as a job's lazy result may still read them.
    """
    folders: list[UniqueDirectory] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table.

    This truncates the lineage, pins partition-dependent values, and gives Spark accurate size statistics
    for planning the next join.
    """
    return write_table(rows, scratch_path(rows.sparkSession, label))
