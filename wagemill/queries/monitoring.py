"""Batch and streaming queries that monitor the prediction log for data quality and drift from the training data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wagemill.operators import drift, quality
from wagemill.operators.monitoring import normalize_log, get_current_window
from wagemill.plans.monitor import backfill, monitor
from wagemill.plans.workspace import Workspace
from wagemill.schema import FEATURES, LOGGED_AT, MONITORED_COLUMNS, PREDICTION
from wagemill.session import new_scratch_dir
from wagemill.sources.logs import read_log, read_named_logs, get_log_status
from wagemill.sources.tables import read_table, get_table_path
from wagemill.streaming.monitoring import DriftStream, QualityStream

logger = logging.getLogger(__name__)

LOG_NAMES = ("prediction_log", "legacy_log")


def log_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy logs, keeping all columns from both schemas."""
    logs = read_named_logs(spark, data_dir, "{" + ",".join(LOG_NAMES) + "}")
    leading_columns = ("log_name", "entry_no", *FEATURES)
    trailing_columns = (PREDICTION, LOGGED_AT)
    return logs.select(
        *leading_columns,
        *logs.drop(*leading_columns, *trailing_columns).columns,
        *trailing_columns
    )


def log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and freshness of the current and legacy logs."""
    current_status, legacy_status = (
        get_log_status(spark, get_table_path(data_dir, name)).select(
            lit(name).alias("log_name"), "*"
        )
        for name in LOG_NAMES
    )
    return current_status.unionByName(legacy_status)


def log_current_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days of the log, with parsed timestamps and column names matching the training data."""
    window = get_current_window(_read_prediction_log(spark, data_dir))
    logger.info("Left out %d log rows with unreadable times", window.n_unreadable)
    return window.rows.select("entry_no", "logged_ts", *MONITORED_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column missing value counts, ranges and summary statistics for the training data and full log."""
    return quality.quality_report(_paired_counts(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table-level data quality metrics for the training data and full log."""
    return quality.quality_summary(
        _baseline(spark, data_dir), normalize_log(_read_prediction_log(spark, data_dir))
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged column's Wasserstein distance from the training data, scored in standard deviations."""
    return drift.wasserstein(_paired_counts(spark, data_dir))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for each low-cardinality logged column."""
    return drift.jensen_shannon(_paired_counts(spark, data_dir))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each logged column."""
    return drift.kolmogorov_smirnov(_paired_counts(spark, data_dir))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each logged column with three to five distinct values."""
    return drift.chi_square(_paired_counts(spark, data_dir))


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pooled two-proportion z-test on each binary logged column."""
    return drift.z_test(_paired_counts(spark, data_dir))


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the appropriate drift test for each column and run it on the last seven days of the log."""
    counts = drift.paired_counts(
        _baseline(spark, data_dir),
        get_current_window(_read_prediction_log(spark, data_dir)).rows,
    )
    return drift.drift_by_column(counts).drop("ref_rows", "cur_rows", "cur_missing")


def drift_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column histograms of the training data and the last seven days of the log, using shared bins."""
    counts = drift.paired_counts(
        _baseline(spark, data_dir),
        get_current_window(_read_prediction_log(spark, data_dir)).rows,
    )
    return drift.shared_bins(counts)


def approx_drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each column's Wasserstein score without sorting its values."""
    return drift.approx_wasserstein(
        _baseline(spark, data_dir), normalize_log(_read_prediction_log(spark, data_dir))
    )


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between postings and requests in location, experience level, title, industry and skills."""
    postings = read_table(spark, data_dir, "postings")
    requests = read_table(spark, data_dir, "score_requests")
    return drift.request_category_drift(postings, requests)


def monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the last seven days of the log and return the recorded metrics."""
    return monitor(
        _baseline(spark, data_dir),
        _read_prediction_log(spark, data_dir),
        Workspace.scratch(spark, "monitor"),
    )


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitoring metrics as of the end of each day in the log."""
    history = backfill(
        _baseline(spark, data_dir),
        _read_prediction_log(spark, data_dir),
        Workspace.scratch(spark, "backfill"),
    )
    return history.select(
        "run_day",
        "n_current_rows",
        "data_quality_score",
        "missing_values_count",
        "n_drifted_features",
        "feature_drift_share",
        "prediction_drift_score",
        "alert_triggered",
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log as a stream and return daily completeness metrics."""
    job = QualityStream(spark, new_scratch_dir(spark, "quality"))
    return job.catch_up(get_table_path(data_dir, "prediction_log")).daily_quality()


def stream_drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log as a stream and return per-column drift for each seven-day sliding window."""
    job = DriftStream(
        spark, new_scratch_dir(spark, "drift"), _baseline(spark, data_dir)
    )
    return job.catch_up(get_table_path(data_dir, "prediction_log")).window_drift()


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_matrix")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, get_table_path(data_dir, "prediction_log"))


def _paired_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.paired_counts(
        _baseline(spark, data_dir), normalize_log(_read_prediction_log(spark, data_dir))
    )
