"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_newest(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the latest modification time in its directory, including ties."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    sibling_statuses = file_system.listStatus(hadoop_path.getParent())
    return all(
        status.getModificationTime() <= modified_at for status in sibling_statuses
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing contents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))
