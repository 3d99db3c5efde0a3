"""The drift log of model inputs and predictions, in the fixed layout shared by all its writers and readers.

The log has one partition ``day=<date>/batch=<id>`` per day and batch. Partitions are committed by an atomic rename
and are immutable, so a file stream reads every row once. An invalid entry is retracted by appending a copy with
``sign`` -1, which lets consumers maintain their counts as sums of signs.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wagemill.functions.times import parse_log_time
from wagemill.operators.revisions import SIGN_COLUMN, as_insertions, as_retractions
from wagemill.schema import LOG_TYPES, LOGGED_AT, to_ddl
from wagemill.session import create_small_df
from wagemill.sources import files
from wagemill.sources.daily import DAY

ENTRY_TYPES = {"entry_no": "bigint", **LOG_TYPES}
LOGGED_IN_COL = "logged_in"

_STORED_TYPES = {**ENTRY_TYPES, LOGGED_IN_COL: "string", SIGN_COLUMN: "int"}
_ENTRY_KEY = ["entry_no", LOGGED_IN_COL]
_COLUMNS_FILE = "_drift_log.json"
_UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class DriftLog:
    """A drift log stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any batch has been appended to this log."""
        return files.is_directory(self.spark, self.path) and files.exists(
            self.spark, f"{self.path}/{_COLUMNS_FILE}"
        )

    def append(
        self,
        entries_df: DataFrame,
        batch_id: str,
        retractions_df: DataFrame | None = None,
    ) -> None:
        """Append a batch idempotently. A retry or duplicate call adds only the partitions that are still missing.

        ``retractions_df`` identifies earlier entries to retract by ``entry_no``, ``logged_at`` and their original
        batch, ``logged_in``.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                f"a batch id takes only letters, digits, dots and dashes: {batch_id!r}"
            )
        changes_df = as_insertions(
            entries_df.select(*ENTRY_TYPES, lit(batch_id).alias(LOGGED_IN_COL))
        )
        if retractions_df is not None:
            # Safe to collect: at most one partition per day and batch, regardless of the row count.
            partitions = (
                _add_day_column(retractions_df)
                .select(DAY, LOGGED_IN_COL)
                .distinct()
                .collect()
            )
            logged_df = self._rows(
                self._part(*partition) for partition in partitions
            ).filter(col(SIGN_COLUMN) > 0)
            changes_df = changes_df.unionByName(
                as_retractions(logged_df.join(retractions_df, _ENTRY_KEY, "left_semi"))
            )
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        try:
            _add_day_column(changes_df).hint("rebalance", DAY).write.partitionBy(
                DAY
            ).parquet(staging_dir)
            if not self.exists():
                files.write_json(
                    self.spark, f"{self.path}/{_COLUMNS_FILE}", _STORED_TYPES
                )
            for day in self._days(staging_dir):
                if not files.exists(self.spark, self._part(day, batch_id)):
                    files.move(
                        self.spark,
                        f"{staging_dir}/{DAY}={day}",
                        self._part(day, batch_id),
                    )
        finally:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
            fs.delete(hadoop_path, True)

    def read(self) -> DataFrame:
        """Return all entries that have not been retracted."""
        return self._standing(self._days(self.path))

    def recent(self, n_days: int) -> DataFrame:
        """Return entries from the latest non-empty day and the ``n_days`` before it, plus any with unparseable times.

        Older partitions are pruned without listing their files.
        """
        days = self._days(self.path)
        ordinals = {
            day: date.fromisoformat(day).toordinal()
            for day in days
            if day != _UNDATED_PARTITION
        }
        latest = next(
            (
                ordinals[day]
                for day in reversed(ordinals)
                if not self._standing([day]).isEmpty()
            ),
            0,
        )
        return self._standing(
            [day for day in days if ordinals.get(day, latest) >= latest - n_days]
        )

    def _standing(self, days: Iterable[str]) -> DataFrame:
        df = self._rows(f"{self.path}/{DAY}={day}" for day in days)
        sign = col(SIGN_COLUMN)
        return (
            df.filter(sign > 0)
            .join(df.filter(sign < 0), _ENTRY_KEY, "left_anti")
            .select(*ENTRY_TYPES)
        )

    def _rows(self, partition_dirs: Iterable[str]) -> DataFrame:
        paths = list(partition_dirs)
        schema = to_ddl(_STORED_TYPES)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _days(self, base_dir: str) -> list[str]:
        return [
            name.removeprefix(f"{DAY}=")
            for name in files.glob_names(self.spark, f"{base_dir}/{DAY}=*")
        ]

    def _part(self, day: str, batch_id: str) -> str:
        return f"{self.path}/{DAY}={day}/batch={batch_id}"


def _add_day_column(entries_df: DataFrame) -> DataFrame:
    day = parse_log_time(col(LOGGED_AT)).cast("date").cast("string")
    return entries_df.withColumn(DAY, coalesce(day, lit(_UNDATED_PARTITION)))
