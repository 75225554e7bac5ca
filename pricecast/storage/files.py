"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

import re
import secrets
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, the format used for catalog locations."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return paths matching a glob, relative to ``base_dir``. Matches must not contain commas."""
    fs, glob_path = resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_dir) + f"/{pattern}"
    )
    hadoop_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(glob_path)
    )
    # Fetch the paths as a single string to avoid one Py4J call per array element.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(hadoop_paths)
    relative_paths = re.findall(
        rf"{re.escape(qualify_path(spark, base_dir))}/([^,]+)[,}}]", joined_paths
    )
    if len(relative_paths) != len(hadoop_paths or ()):
        raise OSError(f"the file system lists {base_dir} under another name")
    return relative_paths


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not (fs.exists(hadoop_path) or fs.mkdirs(hadoop_path)):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, destination_path = resolve_hadoop_path(spark, destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def new_attempt_option() -> tuple[str, int]:
    """Return a random attempt ID write option, so appends ignore a killed application's output.

    Hadoop commits all completed task output it finds under the attempt ID. Spark always uses
    ID 0, so a retry would otherwise duplicate the rows from those tasks.
    """
    return "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
