"""Path utilities and small text file I/O for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or incomplete."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the path, so it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def generate_unique_name(prefix: str) -> str:
    """Return a unique file or directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named temporary directory that is deleted when the application exits."""
    path = f"{parent}/{generate_unique_name('scratch')}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file without triggering a Spark job."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text``, or return an empty string if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
