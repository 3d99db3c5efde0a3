"""A bucketed index of the keys a stream has stored, so a micro-batch reads only the buckets for its own keys.

Compaction follows a binary counter: run n holds the last 1, 2, 4... batches before batch n, its size given by the
lowest set bit of n. The batches before n are therefore covered by one run per set bit, and each key is rewritten a
logarithmic number of times. A completed run has a marker file and is immutable. A run left incomplete by a crash is
rebuilt.
"""

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from json import JSONDecodeError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wagemill.schema import to_ddl
from wagemill.session import create_small_df
from wagemill.sources import files

ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class KeyIndex:
    """An index of the ``types`` columns that ``read_batch`` returns for each batch number, bucketed by ``key``."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    key: str
    read_batch: Callable[[int], DataFrame]
    rows_per_bucket: int = ROWS_PER_BUCKET

    def near(self, keys_df: DataFrame, batch_no: int) -> DataFrame:
        """Return rows from batches before ``batch_no`` that match ``keys_df``, plus the other rows in their buckets."""
        bucket_counts = {
            run: self._n_buckets(self._complete(run))
            for run in _get_covering_runs(0, batch_no)
        }
        # Bucket counts are powers of two, so a key's bucket at the largest count determines its bucket in every run.
        buckets = (
            keys_df.select(self._bucket(max(bucket_counts.values(), default=1)))
            .distinct()
            .collect()
        )
        paths = {
            f"{self._folder(run)}/bucket={row.bucket % n}"
            for run, n in bucket_counts.items()
            for row in buckets
        }
        return self._read(
            [path for path in sorted(paths) if files.exists(self.spark, path)]
        )

    def _complete(self, run: int) -> int:
        """Build the run if it is not already complete, and return its row count."""
        marker_path = f"{self._folder(run)}/_rows.json"
        with suppress(FileNotFoundError, JSONDecodeError):
            return files.read_json(self.spark, marker_path)
        batch_df = self.read_batch(run - 1).select(*self.types)
        source_runs = _get_covering_runs(run & (run - 1), run - 1)
        n_rows = batch_df.count() + sum(map(self._complete, source_runs))
        merged_df = batch_df.unionByName(
            self._read([self._folder(source_run) for source_run in source_runs])
        )
        bucketed_df = merged_df.select("*", self._bucket(self._n_buckets(n_rows))).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.write.option(
            "partitionOverwriteMode", "static"
        ).partitionBy("bucket")
        writer.mode("overwrite").parquet(self._folder(run))
        files.write_json(self.spark, marker_path, n_rows)
        return n_rows

    def _n_buckets(self, n_rows: int) -> int:
        return 1 << (n_rows // self.rows_per_bucket).bit_length()

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(n_buckets)).alias("bucket")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], to_ddl(self.types))
        return self.spark.read.schema(to_ddl(self.types)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folder(self, run: int) -> str:
        return f"{self.path}/run-{run}"


def _get_covering_runs(start_batch: int, end_batch: int) -> list[int]:
    """Return the runs that cover the batches from ``start_batch`` (inclusive) to ``end_batch`` (exclusive)."""
    return (
        [end_batch, *_get_covering_runs(start_batch, end_batch & (end_batch - 1))]
        if end_batch > start_batch
        else []
    )
