"""Hadoop file system operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession

PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the scheme is not `file` (e.g. HDFS)."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = resolve_filesystem(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, source_path = resolve_filesystem(spark, source)
    if not file_system.rename(source_path, resolve_filesystem(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
