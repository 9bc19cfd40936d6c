"""Small questions about storage paths, answered through Hadoop's file system API.

These are the same calls Spark makes for its own reads and writes, so they
work for every storage scheme the cluster can read (HDFS, object stores,
local files).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark output (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    content = jvm.java.io.ByteArrayOutputStream()
    jvm.org.apache.hadoop.io.IOUtils.copyBytes(fs.open(p), content, 4096, True)
    return content.toString("UTF-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to the new file ``path``."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches the glob ``pattern``."""
    fs, p = _fs_path(spark, pattern)
    return bool(fs.globStatus(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


GLOB_CHARS = set("*?[{")


def without_glob(path: str) -> str:
    """The leading part of ``path`` before its first segment holding a glob character."""
    parts = path.rstrip("/").split("/")
    for i, part in enumerate(parts):
        if GLOB_CHARS & set(part):
            return "/".join(parts[:i]) or "/"
    return "/".join(parts)


def _canonical(uri: str) -> str:
    # Local files are spelled both file:/x and file:///x.
    if uri.startswith("file:///"):
        uri = "file:/" + uri[len("file:///"):]
    return uri.rstrip("/") + "/"


def is_within(parent_qualified: str, child_qualified: str) -> bool:
    """Whether a qualified path lies at or below another qualified path."""
    return _canonical(child_qualified).startswith(_canonical(parent_qualified))
