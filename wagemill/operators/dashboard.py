"""Queries over the monitor runs table for the dashboard's tiles, gauges and time series."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, struct, when

from wagemill.functions.numbers import finite_or_null, nan_to_null
from wagemill.functions.text import map_values
from wagemill.functions.times import timestamp_literal
from wagemill.operators.alerts import with_alerts

DEFAULT_SPAN = timedelta(days=7)
RECENT_RUNS = 20

# Maps each gauge metric to (color below all thresholds, {inclusive lower threshold: color}).
GAUGE_BANDS = {
    "data_quality_score": ("darkred", {0.5: "red", 0.7: "yellow", 0.95: "green"}),
    "prediction_drift_score": ("green", {0.5: "red"}),
    "n_drifted_features": ("green", {5: "red"}),
}

_RUN_COLUMNS = ("monitor_id", "run_timestamp")


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range. ``end`` defaults to the latest run's timestamp and ``start`` to ``end - span``."""

    start: datetime | None = None
    end: datetime | None = None
    span: timedelta = DEFAULT_SPAN

    def select(self, runs: DataFrame) -> DataFrame:
        """Filter the runs to this range. The bounds are resolved to literals to allow predicate pushdown."""
        end = self.end or runs.agg(F.max("run_timestamp")).first()[0]
        if end is None:
            return runs
        start = (
            timestamp_literal(self.start)
            if self.start
            else timestamp_literal(end) - self.span
        )
        return runs.filter(col("run_timestamp").between(start, timestamp_literal(end)))


def time_series(runs: DataFrame, time_range: TimeRange = TimeRange()) -> DataFrame:
    """Return one row per ``series`` and run in the range. Drifted-feature counts cover only the latest runs."""
    runs_in_range = time_range.select(runs).withColumn(
        "missing_per_100", col("missing_values_count") / 100
    )
    metrics = (
        "data_quality_score",
        "missing_values_count",
        "missing_per_100",
        "feature_drift_share",
        "prediction_drift_score",
    )
    recent_runs = _get_latest_runs(runs_in_range, RECENT_RUNS)
    return _unpivot_metrics(runs_in_range, "series", *metrics).unionByName(
        _unpivot_metrics(recent_runs, "series", "n_drifted_features")
    )


def status_tiles(runs: DataFrame) -> DataFrame:
    """Return the latest run's quality score, drift label and alert flag. Nulls are not filled from older runs."""
    drift_share = finite_or_null(col("feature_drift_share"))
    label = when(
        drift_share.isNotNull(),
        format_string("%.0f%% Drifted", F.round(drift_share, 2) * 100),
    )
    return with_alerts(_get_latest_runs(runs, 1)).select(
        *_RUN_COLUMNS,
        finite_or_null(col("data_quality_score")).alias("data_quality_score"),
        label.alias("drift_label"),
        "alert_triggered",
    )


def gauge_bands(runs: DataFrame, time_range: TimeRange = TimeRange()) -> DataFrame:
    """Return the latest non-null value of each gauge metric within the range, with its color ``band``."""
    metrics_df = _unpivot_metrics(
        time_range.select(runs), "metric", *GAUGE_BANDS
    ).dropna(subset=["metric_value"])
    latest_df = metrics_df.groupBy("metric").agg(
        F.max(struct("run_timestamp", "monitor_id", "metric_value")).alias("last")
    )
    band = map_values(
        col("metric"),
        {metric: _band_color(*bands) for metric, bands in GAUGE_BANDS.items()},
    )
    return latest_df.select("metric", "last.*").select(
        "metric", *_RUN_COLUMNS, "metric_value", band.alias("band")
    )


def _get_latest_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    return runs.orderBy(desc("run_timestamp"), desc("monitor_id")).limit(n_runs)


def _unpivot_metrics(runs: DataFrame, name_column: str, *metrics: str) -> DataFrame:
    wide_df = runs.select(
        *_RUN_COLUMNS,
        *[nan_to_null(col(metric).cast("double")).alias(metric) for metric in metrics],
    )
    return wide_df.unpivot(_RUN_COLUMNS, metrics, name_column, "metric_value").select(
        name_column, *_RUN_COLUMNS, "metric_value"
    )


def _band_color(base_color: str, threshold_colors: dict[float, str]) -> Column:
    band = lit(base_color)
    for threshold, color in threshold_colors.items():
        band = when(col("metric_value") >= threshold, color).otherwise(band)
    return band
