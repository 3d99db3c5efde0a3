"""Helpers that write intermediate tables and the zipped library for the executors to shared storage."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import wagemill
from wagemill.session import new_scratch_dir
from wagemill.sources.files import resolve_hadoop_path

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The files are kept, as a returned result may depend on them."""
    return _written(df, new_scratch_dir(df.sparkSession, "corpus"))


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function that works like :func:`materialize`, and delete its files on exit."""
    checkpoint_dir = new_scratch_dir(spark, "corpus-steps")
    try:
        yield lambda df: _written(df, f"{checkpoint_dir}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        file_system.delete(hadoop_path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files are then obsolete, so Spark cleans them up eagerly."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(wagemill.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{new_scratch_dir(spark, 'wagemill')}.zip"
    )
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())
    _shipped_contexts.add(sc)
