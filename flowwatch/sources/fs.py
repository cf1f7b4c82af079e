"""Small file-system questions asked through the session's Hadoop configuration.

Works for any Hadoop-compatible store (local, HDFS, S3A, ABFS, GCS) the
session is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing plain file (not a directory)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories directly under ``path``; empty if it is missing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def state_of(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and time of the last change of a file or folder, which tell whether a table was replaced."""
    fs, hpath = _fs_path(spark, path)
    return fs.getContentSummary(hpath).getLength(), fs.getFileStatus(hpath).getModificationTime()


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path``, in order; empty if it is missing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if it is missing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in one step; an error (FileAlreadyExistsException) if it exists."""
    sc = spark.sparkContext
    jvm = sc._jvm
    fs, target = _fs_path(spark, path)
    fs.mkdirs(target.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(draft, target, sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Exception:
        fs.delete(draft, False)
        raise
