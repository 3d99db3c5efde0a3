"""Alert and dashboard queries over the monitor run history."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import dashboard
from wagemill.operators.alerts import with_alerts
from wagemill.operators.dashboard import TimeRange
from wagemill.plans.monitor import write_alerts
from wagemill.plans.workspace import Workspace
from wagemill.sources.tables import read_table


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert status and message of each monitor run, and write each triggered alert as JSON."""
    runs_with_alerts = with_alerts(read_table(spark, data_dir, "monitor_runs"))
    write_alerts(runs_with_alerts, Workspace.scratch(spark, "alerts"))
    return runs_with_alerts.select("monitor_id", "alert_triggered", "alert_message")


def dashboard_job(
    spark: SparkSession, data_dir: str, time_range: TimeRange = TimeRange()
) -> DataFrame:
    """Return the dashboard time series, by default for the seven days up to the latest run."""
    return dashboard.time_series(
        read_table(spark, data_dir, "monitor_runs"), time_range
    )


def dashboard_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard status tiles for the latest run."""
    return dashboard.status_tiles(read_table(spark, data_dir, "monitor_runs"))


def metric_bands(
    spark: SparkSession, data_dir: str, time_range: TimeRange = TimeRange()
) -> DataFrame:
    """Return the latest non-null value of each gauge, with its color band."""
    return dashboard.gauge_bands(
        read_table(spark, data_dir, "monitor_runs"), time_range
    )
