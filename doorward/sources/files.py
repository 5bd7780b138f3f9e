"""Utilities for any Hadoop-compatible file system that Spark is configured to access.

Outputs are written to a staging path and then renamed into place, so any output that exists is complete.
Nothing is ever overwritten. Like streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import tempfile
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import islice
from uuid import uuid4

from pyspark.sql import SparkSession

_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of `path` in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(
    spark: SparkSession, directory: str, limit: int | None = None
) -> list[str]:
    """Return the sorted names of up to `limit` committed entries, or an empty list if `directory` does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(
        islice((name for name in names if not name.startswith(("_", "."))), limit)
    )


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Create `path` atomically using `write_fn`, unless it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        return
    staging_path = f"{hadoop_path.getParent().toString()}/_unfinished-{uuid4().hex}"
    write_fn(staging_path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(
            f"could not move {staging_path} to {path}; is another run writing there?"
        )


class ManagedFolder:
    """A directory created and owned by this object, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str, write_fn: Callable[[str], None]):
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        write_once(spark, path, write_fn)
        self._entries = {
            name: _get_filesystem_and_path(spark, f"{path}/{name}")[1]
            for name in list_names(spark, path)
        }

    def keep_only(self, names: Collection[str]) -> bool:
        """Delete managed entries not in `names`, and the directory if none remain. Return whether any remain."""
        for name in self._entries.keys() - names:
            self._system.delete(self._entries.pop(name), True)
        if not self._entries:
            self._system.delete(self._location, True)
        return bool(self._entries)


def add_partitioned_files(
    spark: SparkSession, directory: str, write_fn: Callable[[str], None]
) -> None:
    """Stage partitioned output using `write_fn`, then move its files into the matching partitions of `directory`.

    Spark's append mode shares one temporary directory between runs, so it would also commit the output of
    tasks completed by an earlier run that was killed.
    """
    staging_path = f"{directory}/_unfinished-{uuid4().hex}"
    write_fn(staging_path)
    fs, staging_hadoop_path = _get_filesystem_and_path(spark, staging_path)
    for partition in list_names(spark, staging_path):
        target = _get_filesystem_and_path(spark, f"{directory}/{partition}")[1]
        fs.mkdirs(target)
        for name in list_names(spark, f"{staging_path}/{partition}"):
            if not fs.rename(
                _get_filesystem_and_path(spark, f"{staging_path}/{partition}/{name}")[
                    1
                ],
                target,
            ):
                raise OSError(f"could not move {name} into {directory}/{partition}")
    fs.delete(staging_hadoop_path, True)


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file, unless it already exists."""

    def write_json(staging_path: str) -> None:
        fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(metadata, indent=2).encode())
        finally:
            stream.close()

    write_once(spark, path, write_json)


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a file written by `write_metadata`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that the cluster shares through `spark.checkpoint.dir`."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _get_local_scratch_root().name
    return f"{root.rstrip('/')}/doorward-{label}-{uuid4().hex}"


def write_scratch(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Write a new shared scratch directory using `write_fn`, deleted when the `scratch_scope` or application ends."""
    path = new_scratch_path(spark, "scratch")
    write_fn(path)
    if (scratch_paths := _scoped_scratch.get()) is not None:
        scratch_paths.append(path)
    else:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so they do not accumulate in a long-running stream."""
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode. It is deleted on process exit, with any tokens and hashes."""
    return tempfile.TemporaryDirectory(prefix="doorward-", ignore_cleanup_errors=True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
