"""Scratch space on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.files import Folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="stridelake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> Folder:
    """The library's folder below `spark.checkpoint.dir`. Only a session on one machine may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = _local_temp_dir().name
    return Folder(spark, f"{root.rstrip('/')}/stridelake")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    folder = shared_folder(spark)
    name = folder.new_name(f"{prefix}-")
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove_own, name)
    return f"{folder.path}/{name}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch directories created within this context on exit.

    Directories created outside it are retained, because a returned DataFrame may still read from them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once by writing it to scratch space as Parquet and reading it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer size statistics.
    """
    return write_and_read_back(scratch_path(df.sparkSession, prefix), df)


def write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
