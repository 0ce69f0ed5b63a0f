"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from packcast.runtime import new_scratch_path

# ``is_write_complete`` needs the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file via a temporary file and rename, leaving the target intact if the copy fails."""
    (src_fs, src_path), (dst_fs, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    tmp_path = hadoop.fs.Path(
        dst_path.getParent(), f".{dst_path.getName()}.{uuid.uuid4().hex}"
    )
    hadoop.io.IOUtils.copyBytes(
        src_fs.open(src_path), dst_fs.create(tmp_path, False), hadoop_conf
    )
    if not dst_fs.rename(tmp_path, dst_path):
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop.fs.Options.Rename, 1
        )
        rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
        file_context = hadoop.fs.FileContext.getFileContext(
            dst_fs.getUri(), hadoop_conf
        )
        file_context.rename(tmp_path, dst_path, rename_options)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch path in the shared directory and delete it recursively on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
