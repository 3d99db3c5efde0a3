"""Day-partitioned tables with idempotent writes."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wagemill.schema import to_ddl
from wagemill.session import create_small_df
from wagemill.sources import files

DAY = "day"
BATCH_NO = "batch_no"
# By default, Spark's JSON writer truncates timestamps to milliseconds and omits null fields.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# The leading underscore makes Spark skip compacted runs when the journal directory is read as a plain table.
_RUNS_DIR = "_runs"


def get_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct days in ``df``. Dates have low cardinality, so they are safe to collect."""
    return sorted(row[0] for row in df.select(DAY).dropna().distinct().collect())


def _list_partition_days(spark: SparkSession, path: str) -> list[date]:
    names = files.glob_names(spark, f"{path}/{DAY}=*")
    return [date.fromisoformat(name.removeprefix(f"{DAY}=")) for name in names]


@dataclass(frozen=True)
class _DayPartitionedStore:
    """Base class for file-backed tables with the schema ``types`` and one directory per partition."""

    partition_types: ClassVar[Mapping[str, str]]

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    file_format: str = "parquet"

    def days(self) -> list[date]:
        """Return the sorted days that have a partition directory."""
        return _list_partition_days(self.spark, self.path)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read ``days`` (default: all), including partition columns. Other days are pruned before file listing."""
        return self._read_folders(
            [self._folder(day) for day in self.days() if days is None or day in days]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        schema = to_ddl({**self.types, **self.partition_types})
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**JSON_OPTIONS)
        )
        return reader.option("basePath", self.path).load(paths)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        # Rebalance to produce well-sized files for each day and to split skewed days across tasks.
        rebalanced_df = df.select(*self.types, *self.partition_types).hint(
            "rebalance", *self.partition_types
        )
        writer = rebalanced_df.write.format(self.file_format).options(
            **JSON_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.mode("overwrite").partitionBy(*self.partition_types).save(self.path)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{DAY}={day.isoformat()}"


class DailyTable(_DayPartitionedStore):
    """A result table that is updated by overwriting whole ``day`` partitions."""

    partition_types = {DAY: "date"}

    def put_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, leaving all others unchanged."""
        self._overwrite_partitions(df)


class BatchJournal(_DayPartitionedStore):
    """A table that micro-batches append to, partitioned by ``day`` and ``batch_no``."""

    partition_types = {DAY: "date", BATCH_NO: "bigint"}

    def put_batch(self, df: DataFrame, batch_no: int) -> None:
        """Append a micro-batch. A replayed batch overwrites its own partitions."""
        self._overwrite_partitions(df.withColumn(BATCH_NO, lit(batch_no)))


@dataclass(frozen=True)
class CompactedJournal(BatchJournal):
    """A journal with tiered compaction, so later batches can read it cheaply however many partitions a day has.

    Every ``fan_in`` batch partitions of a day are copied into a compacted run, every ``fan_in`` runs into a larger
    run, and so on. Reads use the largest runs plus the few partitions written after them. Only partitions before the
    current batch are compacted, since they are immutable. A run is visible once its commit marker is written; a run
    left incomplete by a crash is rebuilt.
    """

    fan_in: int = 16

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        compacted_days = [
            day
            for day in _list_partition_days(self.spark, f"{self.path}/{_RUNS_DIR}")
            if days is None or day in days
        ]
        if not compacted_days:
            return super().read(days)
        paths = [
            self._folder(day)
            for day in self.days()
            if day not in compacted_days and (days is None or day in days)
        ]
        run_paths = []
        for day in compacted_days:
            last_compacted = -1
            for first_batch, last_batch in sorted(
                self._marked_runs(day), key=lambda run: (run[0], -run[1])
            ):
                if first_batch > last_compacted:
                    run_paths.append(
                        self._run_folder(day, f"{first_batch}-{last_batch}")
                    )
                    last_compacted = last_batch
            paths += [
                f"{self._folder(day)}/{BATCH_NO}={batch}"
                for batch in self._parts(day)
                if batch > last_compacted
            ]
        uncompacted_df = self._read_folders(paths)
        reader = self.spark.read.schema(uncompacted_df.schema)
        return (
            uncompacted_df.unionByName(
                reader.parquet(*run_paths, recursiveFileLookup=True)
            )
            if run_paths
            else uncompacted_df
        )

    def put_batch(self, df: DataFrame, batch_no: int) -> None:
        super().put_batch(df, batch_no)
        for day in get_distinct_days(df) if batch_no >= self.fan_in else ():
            committed_batches = [
                batch for batch in self._parts(day) if batch < batch_no
            ]
            run_length = 1
            while (
                committed_batches
                and len(committed_batches) % (run_length * self.fan_in) == 0
            ):
                run_length *= self.fan_in
            if run_length > 1:
                self._merge(day, committed_batches[-run_length], committed_batches[-1])

    def _merge(self, day: date, first_batch: int, last_batch: int) -> None:
        if (first_batch, last_batch) in self._marked_runs(day):
            return
        run_path = self._run_folder(day, f"{first_batch}-{last_batch}")
        df = self.read([day]).filter(col(BATCH_NO).between(first_batch, last_batch))
        df.hint("rebalance").write.mode("overwrite").parquet(run_path)
        files.write_json(
            self.spark,
            f"{run_path}.json",
            {"first_batch": first_batch, "last_batch": last_batch},
        )

    def _parts(self, day: date) -> list[int]:
        names = files.glob_names(self.spark, f"{self._folder(day)}/{BATCH_NO}=*")
        return sorted(int(name.removeprefix(f"{BATCH_NO}=")) for name in names)

    def _marked_runs(self, day: date) -> list[tuple[int, ...]]:
        markers = files.glob_names(self.spark, self._run_folder(day, "*.json"))
        return [
            tuple(map(int, marker.removesuffix(".json").split("-")))
            for marker in markers
        ]

    def _run_folder(self, day: date, name: str) -> str:
        return f"{self.path}/{_RUNS_DIR}/{DAY}={day.isoformat()}/{name}"
