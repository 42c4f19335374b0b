"""Small filesystem helpers on Hadoop paths (local, HDFS or object stores)."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it doesn't exist."""
    fs, p = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; one that exists already is an error."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """Paths of all files below ``folder``, relative to it."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return set()
    root, found = fs.makeQualified(p).toUri().getPath(), set()
    files = fs.listFiles(p, True)
    while files.hasNext():
        found.add(posixpath.relpath(files.next().getPath().toUri().getPath(), root))
    return found


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself (never caller paths)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
