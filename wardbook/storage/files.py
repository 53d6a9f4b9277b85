"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_path(base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir``, leaving absolute paths and URIs unchanged."""
    return (
        str(path)
        if re.match(r"/|[a-z][a-z0-9+.-]*:/", str(path))
        else join(base_dir, str(path))
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isDirectory()
    )


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names, or an empty list if the folder does not exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isFile()
    )


def _list_entries(spark: SparkSession, folder: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
