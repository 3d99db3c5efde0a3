"""DuckDB reference SQL for the alert and dashboard queries."""

from wagemill.queries.shared_sql import finite_or_null, nan_to_null, unpivot

_DRIFT_SHARE = finite_or_null("feature_drift_share")
_DRIFT_SCORE = finite_or_null("prediction_drift_score")
_SERIES_METRICS = (
    "data_quality_score",
    "missing_values_count",
    "missing_per_100",
    "feature_drift_share",
    "prediction_drift_score",
)
_GAUGE_METRICS = ("data_quality_score", "prediction_drift_score", "n_drifted_features")
_RUN_COLUMNS = "monitor_id, run_timestamp, "


def _as_decimal(expr: str) -> str:
    return f"({expr})::VARCHAR::DECIMAL(35, 20)"


ALERT_MESSAGE = f"""
coalesce('DRIFT ALERT | ' || nullif(concat_ws(' | ',
    CASE WHEN {_DRIFT_SHARE} > 0.30
        THEN 'Feature drift share ' || round({_as_decimal(_DRIFT_SHARE)} * 100, 1) || '% > threshold 30.0%' END,
    CASE WHEN {_DRIFT_SCORE} > 0.15
        THEN 'Prediction drift score ' || round({_as_decimal(_DRIFT_SCORE)}, 4) || ' > threshold 0.15' END,
    CASE WHEN missing_values_count > 0 THEN 'Missing values detected: ' || missing_values_count END
), ''), 'healthy')"""

ALERTS = f"""
SELECT monitor_id, alert_message <> 'healthy' AS alert_triggered, alert_message
FROM (SELECT monitor_id, {ALERT_MESSAGE} AS alert_message FROM monitor_runs)
"""

_IN_RANGE_CTE = """
in_range AS (
    SELECT *, missing_values_count / 100 AS missing_per_100 FROM monitor_runs
    WHERE run_timestamp >= (SELECT max(run_timestamp) FROM monitor_runs) - INTERVAL 7 DAY
)"""

TIME_SERIES = f"""
WITH {_IN_RANGE_CTE}, recent AS (SELECT * FROM in_range ORDER BY run_timestamp DESC, monitor_id DESC LIMIT 20)
SELECT column_name AS series, monitor_id, run_timestamp, v AS metric_value
FROM ({unpivot("in_range", _SERIES_METRICS, nan_to_null("{}"), _RUN_COLUMNS)}
      UNION ALL {unpivot("recent", ["n_drifted_features"], nan_to_null("{}"), _RUN_COLUMNS)})
"""

STATUS_TILES = f"""
SELECT monitor_id, run_timestamp, {finite_or_null("data_quality_score")} AS data_quality_score,
    round({_as_decimal(_DRIFT_SHARE)} * 100, 0) || '% Drifted' AS drift_label, {ALERT_MESSAGE} <> 'healthy' AS alert_triggered
FROM monitor_runs ORDER BY run_timestamp DESC, monitor_id DESC LIMIT 1
"""

GAUGE_BANDS = f"""
WITH {_IN_RANGE_CTE}
SELECT column_name AS metric, monitor_id, run_timestamp, v AS metric_value,
    CASE column_name
        WHEN 'data_quality_score' THEN
            CASE WHEN v < 0.5 THEN 'darkred' WHEN v < 0.7 THEN 'red' WHEN v < 0.95 THEN 'yellow' ELSE 'green' END
        WHEN 'prediction_drift_score' THEN if(v < 0.5, 'green', 'red')
        ELSE if(v < 5, 'green', 'red')
    END AS band
FROM ({unpivot("in_range", _GAUGE_METRICS, nan_to_null("{}"), _RUN_COLUMNS)}) WHERE v IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY run_timestamp DESC, monitor_id DESC) = 1
"""
