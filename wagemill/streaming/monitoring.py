"""Streaming monitors for the prediction log: daily completeness and drift over sliding windows.

A row with ``sign`` -1 retracts an earlier row. A log without that column is treated as insert-only.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, isnull, sequence, when

from wagemill.functions.numbers import is_missing, total
from wagemill.operators.counts import aggregate_cells, as_double_columns
from wagemill.operators.monitoring import WINDOW_DAYS, normalize_log
from wagemill.operators.ordering import get_num_ranges, scoped_shuffle_partitions
from wagemill.operators.quality import gap_metrics
from wagemill.operators.revisions import SIGN_COLUMN
from wagemill.operators.window_drift import Baseline
from wagemill.schema import LOG_TYPES, MONITORED_COLUMNS
from wagemill.session import materialize, create_small_df
from wagemill.sources import files
from wagemill.sources.daily import DAY, CompactedJournal, DailyTable, get_distinct_days
from wagemill.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_SIGNED_LOG_TYPES = {**LOG_TYPES, SIGN_COLUMN: "int"}
_QUALITY_TYPES = {
    "n_rows": "bigint",
    "missing_values_count": "bigint",
    "schema_errors": "bigint",
    "data_quality_score": "double",
}
_COUNT_TYPES = {"column_name": "string", "value": "double", "n": "bigint"}
_DRIFT_TYPES = {
    "column_name": "string",
    "n_cur": "bigint",
    "test_name": "string",
    "score": "double",
    "drifted": "boolean",
}


def _prepare_monitored_log(log_df: DataFrame) -> DataFrame:
    return (
        normalize_log(log_df)
        .withColumn(DAY, col("logged_ts").cast("date"))
        .fillna({SIGN_COLUMN: 1})
    )


class QualityStream(StreamJob):
    """Computes daily completeness scores. Spark's state store holds one row of counters per day."""

    input_types = _SIGNED_LOG_TYPES
    output_mode = "update"
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scores = DailyTable(spark, f"{self.folder}/scores", _QUALITY_TYPES)
        self._dropped_report = f"{self.folder}/dropped.json"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        missing_counts = array(
            *[
                total(col(SIGN_COLUMN), is_missing(col(name)))
                for name in MONITORED_COLUMNS
            ]
        )
        return (
            _prepare_monitored_log(stream_df)
            .groupBy(DAY)
            .agg(F.sum(SIGN_COLUMN).alias("n_rows"), missing_counts.alias("gaps"))
        )

    def merge_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        updates_df = materialize(batch_df)
        n_missing_values, n_incomplete_columns, score = gap_metrics(
            col("gaps"), col("n_rows")
        )
        self._scores.put_days(
            updates_df.dropna(subset=[DAY]).select(
                DAY,
                "n_rows",
                n_missing_values.alias("missing_values_count"),
                n_incomplete_columns.alias("schema_errors"),
                score.alias("data_quality_score"),
            )
        )
        n_undated = updates_df.agg(F.max(when(isnull(DAY), col("n_rows")))).first()[0]
        if n_undated is not None:
            logger.warning(
                "So far, %d log rows were dropped for unreadable times", n_undated
            )
            files.write_json(
                self.spark, self._dropped_report, {"unreadable_times": n_undated}
            )

    def daily_quality(self) -> DataFrame:
        """Return the current quality metrics, one row per non-empty ``log_day``."""
        return (
            self._scores.read()
            .filter("n_rows > 0")
            .select(col(DAY).alias("log_day"), *_QUALITY_TYPES)
        )

    def n_dropped(self) -> int:
        """Return the number of rows dropped so far for unparseable timestamps."""
        has_report = files.exists(self.spark, self._dropped_report)
        return (
            files.read_json(self.spark, self._dropped_report)["unreadable_times"]
            if has_report
            else 0
        )


class DriftStream(StreamJob):
    """Computes per-column drift scores over sliding windows of ``days`` days, one starting at each midnight.

    Exact tests need full distributions, which would grow Spark's state without bound. Instead, each batch persists
    its daily value counts, and only the windows that contain one of its days are recomputed.
    """

    input_types = _SIGNED_LOG_TYPES

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        days: int = WINDOW_DAYS,
    ):
        super().__init__(spark, folder)
        self._baseline = Baseline(baseline)
        self._days = days
        self._counts = CompactedJournal(spark, f"{self.folder}/counts", _COUNT_TYPES)
        self._scores = DailyTable(spark, f"{self.folder}/scores", _DRIFT_TYPES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _prepare_monitored_log(stream_df).dropna(subset=[DAY])

    def merge_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        value_columns = as_double_columns(MONITORED_COLUMNS)
        with scoped_shuffle_partitions(
            batch_df.sparkSession, batch_df.count() * len(value_columns)
        ):
            batch_counts_df = materialize(
                aggregate_cells(
                    batch_df, value_columns, [DAY, "value"], {"n": F.sum(SIGN_COLUMN)}
                )
            )
            window_starts = self._spread(get_distinct_days(batch_counts_df), step=-1)
            if not window_starts:
                return
            self._counts.put_batch(batch_counts_df, batch_no)
        counts_df = self._net_counts(self._spread(window_starts, step=1))
        current_df = counts_df.withColumn(
            "windows", sequence(date_sub(DAY, self._days - 1), DAY)
        )
        # A placeholder row ensures a window's scores are overwritten even if all its rows have been retracted.
        placeholders_df = create_small_df(
            self.spark, [(start,) for start in window_starts], "window date"
        )
        scores_df = self._baseline.drift_by_window(
            current_df, window_starts
        ).unionByName(placeholders_df, allowMissingColumns=True)
        self._scores.put_days(scores_df.withColumnRenamed("window", DAY))

    def window_drift(self) -> DataFrame:
        """Return the current drift scores, one row per column for each non-empty window."""
        scores_df = self._scores.read().dropna(subset=["column_name"])
        return scores_df.select(
            col(DAY).cast("timestamp_ntz").alias("window_start"), *_DRIFT_TYPES
        )

    def _net_counts(self, days: list[date]) -> DataFrame:
        """Return the net count of each value on each of ``days``, summed over all batches so far."""
        stored_df = self._counts.read(days)
        group_keys = [DAY, "column_name", "value"]
        if n_partitions := get_num_ranges(self.spark, stored_df.count()):
            stored_df = stored_df.repartition(n_partitions, *group_keys)
        return materialize(
            stored_df.groupBy(*group_keys).agg(F.sum("n").alias("n")).filter("n > 0")
        )

    def _spread(self, days: list[date], step: int) -> list[date]:
        """Expand each day to a full window of dates, forward (``step=1``) or backward (``step=-1``)."""
        ordinals = {
            day.toordinal() + step * offset
            for day in days
            for offset in range(self._days)
        }
        return [
            date.fromordinal(ordinal)
            for ordinal in sorted(ordinals)
            if 1 <= ordinal <= date.max.toordinal()
        ]
