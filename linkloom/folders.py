"""Directory operations for any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Force Spark to write the success marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, posixpath.join(path, SUCCESS_MARKER))


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_prefix_depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth from the root of a path, or of a glob's wildcard-free directory prefix."""
    prefix = re.sub(r"[^/]*[*?\[{].*", "", pattern)
    fs, hadoop_path = _get_fs_and_path(spark, prefix or ".")
    return fs.makeQualified(hadoop_path).depth()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class ManagedTempDir:
    """A uniquely named temporary directory. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self.path = posixpath.join(parent_dir, f"{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``path`` if the block succeeds.

    This ensures ``path`` is either complete or absent. Staging names are unique, so leftovers from
    a killed run cannot collide with a later run.
    """
    require_absent(spark, path)
    parent_dir, name = posixpath.split(path.rstrip("/"))
    staging_dir = ManagedTempDir(spark, parent_dir, f"_draft-{name}")
    try:
        yield staging_dir.path
        move(spark, staging_dir.path, path)
    except Exception:
        staging_dir.remove()
        raise
