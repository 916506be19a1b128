"""Hadoop FileSystem helpers for paths and small marker files on any supported file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve `path` to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if the path is a file or does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    # One Py4J call per entry is slow for large directories, so fetch the listing as a single string: "{path,path}".
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    _, *entries = listing.split(f"{fs.makeQualified(hadoop_path).toString()}/")
    return sorted(entry[:-1] for entry in entries)


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files of a completed write into another table. Each file is moved atomically."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path)
    for name in list_names(spark, source):
        paths = (
            _get_filesystem_and_path(spark, f"{directory}/{name}")[1]
            for directory in (source, target)
        )
        if name.startswith("part-") and not fs.rename(*paths):
            raise OSError(f"Could not move {name} from {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
