"""Small-file I/O through the Hadoop FileSystem API, for any path Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def delete_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on one the caller named and created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/_draft-{uuid.uuid4().hex}"
    )
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"Another writer has already created {folder}/{name}.")
