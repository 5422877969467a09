"""Helpers for folders and intermediate tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Small row groups let many tasks read an intermediate table in parallel even if it has few files.
ROW_GROUP_BYTES = 8 * 2**20

# Materializes a DataFrame under a label: :func:`materialize` or :meth:`Scratch.store`.
StoreFn = Callable[[DataFrame, str], DataFrame]

# Paths committed by this process. It may delete only these and its own scratch folders.
_paths_committed_this_run: set[str] = set()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under ``spark.checkpoint.dir``, accessible to all executors.

    That setting is optional only in local mode, which falls back to a temporary folder.
    """
    return f"{_get_shared_work_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so that later steps survive executor loss.

    The table is not deleted, as the caller may read it at any time. Use :class:`Scratch` for
    tables that should be cleaned up.
    """
    return _materialize_parquet(rows, new_work_folder(rows.sparkSession, label))


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving partitioning and row order. :func:`materialize` guarantees
    neither, because Spark splits and packs a table's files into new partitions on every read.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_work_root(rows.sparkSession))
    return rows.checkpoint()


class Scratch:
    """Context manager that keeps a job's intermediate tables in a new folder, deleted on exit.

    Results needed after the block must be saved or materialized inside it. The folder is created
    under the shared work folder, or under ``parent`` if a result will be renamed into that folder.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._folder = (
            f"{parent or _get_shared_work_root(spark)}/{label}-{uuid.uuid4().hex}"
        )
        self._paths: dict[DataFrame, str] = {}
        self._checkpoints: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for path in (self._folder, *self._checkpoints):
            self._remove(path)

    def path(self, label: str) -> str:
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows`` as a scratch table, partitioned by the ``by`` columns."""
        path = self.path(label)
        stored_df = _materialize_parquet(rows, path, by)
        self._paths[stored_df] = path
        return stored_df

    def pin(self, rows: DataFrame) -> DataFrame:
        checkpointed_df = pin(rows)
        checkpoint_file = (
            checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        self._checkpoints.append(checkpoint_file.get())
        return checkpointed_df

    def release(self, stored_df: DataFrame) -> None:
        """Delete a table returned by :meth:`store` without waiting for the context to exit."""
        self._remove(self._paths.pop(stored_df))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """List the numeric values of the ``name=value`` partitions; empty if ``path`` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Convert the listing to a string in the JVM to avoid several Py4J calls per entry.
    apache = spark.sparkContext._jvm.org.apache
    entries = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    listing = apache.commons.lang3.ArrayUtils.toString(entries)
    return re.findall(rf"/{name}=([-\d_]+)[,}}]", listing)


def max_partition_value(spark: SparkSession, path: str, name: str) -> int | None:
    """Return the highest non-negative ``n`` among the ``name=n`` partitions, or None if none exist."""
    return max(
        map(int, filter(str.isdigit, list_partition_values(spark, path, name))),
        default=None,
    )


def move_into_place(spark: SparkSession, finished: str, target: str) -> bool:
    """Commit a staged file or folder by renaming it. Return False if ``target`` already exists.

    Like streaming checkpoints, this requires a file system with atomic rename.
    """
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, finished)[1], target_path):
        raise OSError(f"Could not move {finished} to {target}")
    _paths_committed_this_run.add(target)
    return True


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this process committed it, and return whether it did."""
    if path not in _paths_committed_this_run:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _paths_committed_this_run.discard(path)
    return True


def _get_shared_work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = _create_local_work_root()
    return root.rstrip("/")


@cache
def _create_local_work_root() -> str:
    return tempfile.mkdtemp(prefix="tonewatch-")


def _materialize_parquet(
    rows: DataFrame, path: str, by: Sequence[str] = ()
) -> DataFrame:
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, partitionBy=by or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
