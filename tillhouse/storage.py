"""Utilities for small files and scratch space on the cluster's shared file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Track the directories created by this module; no others are ever deleted.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which support any URI that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog would resolve a relative path differently."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def change_file_extension(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of Spark's part files in ``folder`` from ``old`` to ``new``."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*{old}")
    for status in file_system.globStatus(pattern) or ():
        _, new_path = _resolve_hadoop_path(
            spark, status.getPath().toString().removesuffix(old) + new
        )
        if not file_system.rename(status.getPath(), new_path):
            raise OSError(f"could not rename {status.getPath()}")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON file, such as a report, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by :func:`write_json`, or return ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class CommitLog:
    """A single-writer log of sequentially numbered JSON records in a directory.

    Appends are atomic, so a job can commit several writes by appending one record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*.json")
        self._size = len(file_system.globStatus(pattern) or ())

    def __len__(self) -> int:
        while exists(self._spark, self._path(self._size)):
            self._size += 1
        return self._size

    def read(self, index: int) -> dict:
        """Return the record at the given zero-based index."""
        return read_json(self._spark, self._path(index))

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the log is empty."""
        size = len(self)
        return self.read(size - 1) if size else None

    def append(self, record: dict) -> None:
        """Append a record at the next index."""
        path = self._path(len(self))
        write_json(self._spark, f"{path}.draft", record)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not file_system.rename(hadoop_path.suffix(".draft"), hadoop_path):
            raise OSError(f"could not commit {path}; is another job writing there?")

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:010d}.json"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single process may go without the setting.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage. It is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long jobs."""
    created_dirs: list[str] = []
    token = _scoped_scratch_paths.set(created_dirs)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in created_dirs:
            _remove_scratch_dir(spark, folder)


def store(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``df`` to a scratch table partitioned by ``partition_cols``.

    This truncates the lineage, survives executor loss and gives the optimizer the actual size.
    """
    folder = create_scratch_dir(df.sparkSession, "step")
    materialized = store(df, f"{folder}/rows", *partition_cols)
    _scratch_paths[materialized] = folder
    return materialized


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate scratch tables."""
    folder = create_scratch_dir(spark, "result")
    with scratch_scope(spark):
        return store(compute(), f"{folder}/rows")


def drop_materialized(*materialized: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in materialized:
        _remove_scratch_dir(df.sparkSession, _scratch_paths.pop(df))


def _remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
