"""Helpers for Hadoop-compatible file systems and shared scratch storage."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCRATCH_DIR_CONF = "spark.checkpoint.dir"
_BATCH_BYTES_PER_CORE = 512 * 1024**2


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, directory: str) -> Iterator[str]:
    """List the entry names in a directory, non-recursively. A missing directory yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return (entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, as required by file stream readers."""
    directory, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, f"{directory}/_{name}.unfinished")
    with closing(fs.create(temp_path, False)) as file:
        file.write(text.encode())
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def require_empty(spark: SparkSession, directory: str) -> None:
    """Raise `ValueError` if the directory is not empty, to protect existing data."""
    if any(list_folder(spark, directory)):
        raise ValueError(f"{directory} is not empty")


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Check for the `_SUCCESS` marker left by a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size to limit reprocessing after a restart."""
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, which every executor can reach."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SCRATCH_DIR_CONF} to a folder that all executors share"
            )
        root = _local_scratch_dir()
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex}")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for timestamp columns.

    Building the dictionaries is slow, and timestamps rarely repeat.
    """
    timestamp_cols = (
        name for name, data_type in rows.dtypes if data_type == "timestamp"
    )
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in timestamp_cols}
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning and
    gives the planner accurate size statistics. The table is deleted when the application exits.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "stage"))


class IterationCheckpointer:
    """Checkpoints an iterative algorithm in which each state is computed from the previous one.

    Storing a state deletes this instance's previous checkpoint, so at most two exist at a time,
    regardless of the number of iterations.
    """

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but invalidates the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        directory = new_scratch_path(spark, "relay")
        checkpoint_df = _materialize(rows, directory)
        if self._folder is not None:
            fs, previous_path = _get_fs_and_path(spark, self._folder)
            fs.delete(previous_path, True)
        self._folder = directory
        return checkpoint_df


def _materialize(rows: DataFrame, directory: str) -> DataFrame:
    spark = rows.sparkSession
    parquet_writer(rows).parquet(directory)
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(directory)


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="funnelhouse-")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
