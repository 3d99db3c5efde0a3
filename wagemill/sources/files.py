"""Utilities for paths and small JSON documents on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Count the slash-separated segments in the path's fully qualified URI, as Spark reports it for input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return len(fs.makeQualified(hadoop_path).toString().rstrip("/").split("/"))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(resolve_hadoop_path(spark, source)[1], target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document as single-line JSON. Dates and times are serialized as strings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(document, default=str) + "\n", "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def collect_as_records(report: DataFrame) -> list[dict[str, Any]]:
    """Collect a report as JSON-serializable dicts. It must be small by design, such as one row per column."""
    records = [row.asDict(recursive=True) for row in report.collect()]
    # JSON does not support NaN or infinity, so convert them to strings.
    return json.loads(json.dumps(records, default=str), parse_constant=str)
