"""Prediction log windowing and monitoring metrics, for a single window or a daily backfill."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from wagemill.functions.numbers import completeness
from wagemill.functions.times import parse_log_time, timestamp_literal
from wagemill.operators.alerts import MEASUREMENTS, with_alerts
from wagemill.operators.counts import as_double_columns, count_values
from wagemill.operators.window_drift import Baseline
from wagemill.schema import (
    LOGGED_AT,
    MONITORED_COLUMNS,
    PREDICTION,
    TARGET,
    require_columns,
)
from wagemill.session import materialize, create_small_df

WINDOW_DAYS = 7
# Dataset-level drift is flagged when at least this share of columns has drifted.
DATASET_DRIFT_SHARE = 0.5


def normalize_log(log: DataFrame) -> DataFrame:
    """Rename the prediction column to the target name, and add ``logged_ts`` if the log has a timestamp column."""
    renamed_df = log.withColumnRenamed(PREDICTION, TARGET)
    require_columns(renamed_df, MONITORED_COLUMNS, "the prediction log")
    return (
        renamed_df.withColumn("logged_ts", parse_log_time(col(LOGGED_AT)))
        if LOGGED_AT in log.columns
        else renamed_df
    )


def log_status(log: DataFrame) -> DataFrame:
    """Summarize the log in one row: ``n_records``, ``n_columns``, ``n_unreadable`` and ``latest_ts``.

    ``n_columns`` excludes ``entry_no``, and ``n_unreadable`` counts null or unparseable timestamps.
    """
    return log.select(parse_log_time(col(LOGGED_AT)).alias("time")).agg(
        count("*").alias("n_records"),
        lit(len(log.drop("entry_no").columns)).cast("bigint").alias("n_columns"),
        count_if(isnull("time")).alias("n_unreadable"),
        F.max("time").alias("latest_ts"),
    )


@dataclass(frozen=True)
class CurrentWindow:
    """The most recent rows of a log, and the number of rows excluded for a null or unparseable timestamp."""

    rows: DataFrame
    n_unreadable: int


def get_current_window(log: DataFrame, days: int = WINDOW_DAYS) -> CurrentWindow:
    """Return the rows within ``days`` of the latest timestamp, or the whole log if it has no timestamp column."""
    normalized_df = normalize_log(log)
    if LOGGED_AT not in log.columns:
        return CurrentWindow(normalized_df, 0)
    status = log_status(log).first()
    if status.latest_ts is None:
        return CurrentWindow(normalized_df.limit(0), status.n_unreadable)
    start = timestamp_literal(status.latest_ts) - timedelta(days=days)
    # Valid timestamps start with the date, so a filter on the raw string can be pushed down to skip old row groups.
    recent_df = normalized_df.filter(
        col(LOGGED_AT) >= start.cast("date").cast("string")
    )
    return CurrentWindow(
        recent_df.filter(col("logged_ts") >= start), status.n_unreadable
    )


def compute_monitor_metrics(drift: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``drift_by_column`` output into one row of metrics and alert status per group.

    A group is omitted if its reference or current data is empty.
    """
    is_target = col("column_name") == TARGET
    n_drifted = count_if("drifted")
    n_missing = F.sum("cur_missing")
    drift_share = F.round(try_divide(n_drifted, count("*")), 4)
    metrics = drift.groupBy(*by).agg(
        F.max("ref_rows").alias("n_reference_rows"),
        F.max("cur_rows").alias("n_current_rows"),
        completeness(n_missing, F.sum("cur_rows")).alias("data_quality_score"),
        n_missing.alias("missing_values_count"),
        count_if(col("cur_missing") > 0).alias("schema_errors"),
        (drift_share >= DATASET_DRIFT_SHARE).alias("feature_drift_detected"),
        n_drifted.alias("n_drifted_features"),
        drift_share.alias("feature_drift_share"),
        F.max(when(is_target, col("score"))).alias("prediction_drift_score"),
        bool_or(is_target & col("drifted")).alias("prediction_drift_detected"),
    )
    return with_alerts(
        metrics.filter(least("n_reference_rows", "n_current_rows") > 0)
    ).select(
        *by,
        when(col("alert_triggered"), "DRIFT_DETECTED")
        .otherwise("HEALTHY")
        .alias("status"),
        "n_reference_rows",
        "n_current_rows",
        *MEASUREMENTS,
        "alert_triggered",
        col("alert_message").alias("notes"),
    )


def backfill_metrics(
    baseline: DataFrame, log: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the metrics that the monitor would have recorded at the end of each ``run_day`` in the log.

    Values are pre-aggregated by day in one pass, and only those counts are replicated across the sliding windows.
    """
    dated_df = (
        normalize_log(log)
        .withColumn("day", col("logged_ts").cast("date"))
        .dropna(subset=["day"])
    )
    # Safe to collect: one row per calendar day, regardless of the log's size.
    latest_per_day = dated_df.groupBy("day").agg(F.max("logged_ts")).collect()
    window_starts = create_small_df(
        log.sparkSession, latest_per_day, "run_day date, newest timestamp_ntz"
    ).select(
        date_sub("run_day", days).alias("day"),
        (col("newest") - timedelta(days=days)).alias("window_start"),
    )
    # A row belongs to the windows ending on its own day and up to ``days`` days later. The last of these starts
    # partway through the row's day, so it only includes rows logged at or after its start.
    max_day_offset = when(col("logged_ts") >= col("window_start"), days).otherwise(
        days - 1
    )
    with_offset_df = dated_df.join(broadcast(window_starts), "day", "left").withColumn(
        "reach", max_day_offset
    )
    counts = materialize(
        count_values(
            with_offset_df, as_double_columns(MONITORED_COLUMNS), by=["day", "reach"]
        )
    )
    current_counts = counts.withColumn(
        "windows", sequence("day", date_add("day", "reach"))
    )
    drift = Baseline(baseline).drift_by_window(
        current_counts, [row.day for row in latest_per_day]
    )
    return compute_monitor_metrics(
        drift.withColumnRenamed("window", "run_day"), by=["run_day"]
    )
