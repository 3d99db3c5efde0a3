"""DuckDB SQL equivalents of the prediction log, data quality, drift and monitoring queries."""

from wagemill.queries.dashboard_sql import ALERT_MESSAGE
from wagemill.queries.shared_sql import (
    DATE,
    TIME_PATTERN,
    finite_or_null,
    nan_to_null,
    unpivot,
    normalize_text,
)
from wagemill.schema import FEATURES, MONITORED_COLUMNS

_FEATURE_COLUMNS = ", ".join(FEATURES)
_LOGGED_TS = f"""CASE WHEN regexp_full_match(logged_at, '{DATE}([T ]{TIME_PATTERN})?') AND logged_at >= '0001'
    THEN try_cast(logged_at AS TIMESTAMP) END"""
_LOG = f"(SELECT entry_no, {_LOGGED_TS} AS logged_ts, {_FEATURE_COLUMNS}, predicted_salary AS salary_usd FROM prediction_log)"

MERGED_LOGS = f"""
SELECT log_name, entry_no, {_FEATURE_COLUMNS}, job_description_length, predicted_salary, logged_at
FROM (SELECT 'prediction_log' AS log_name, * FROM prediction_log
      UNION ALL BY NAME SELECT 'legacy_log' AS log_name, * FROM legacy_log)
"""

LOG_STATUS = " UNION ALL ".join(
    f"""SELECT '{name}' AS log_name, count(*) AS n_records, (SELECT count(*) - 1 FROM (DESCRIBE {name})) AS n_columns,
        count(*) - count({_LOGGED_TS}) AS n_unreadable, max({_LOGGED_TS}) AS latest_ts FROM {name}"""
    for name in ("prediction_log", "legacy_log")
)

LAST_SEVEN_DAYS = (
    f"SELECT * FROM {_LOG} QUALIFY logged_ts >= max(logged_ts) OVER () - INTERVAL 7 DAY"
)

_TABLES_BY_SIDE = {"reference": "train_matrix", "current": _LOG}

COLUMN_QUALITY = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, column_name, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
        count(*) FILTER (isinf(v)) AS n_infinite, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM (SELECT *, {finite_or_null("v")} AS x FROM ({unpivot(table, MONITORED_COLUMNS, "{}::DOUBLE")})) GROUP BY column_name"""
    for side, table in _TABLES_BY_SIDE.items()
)

_MISSING_COUNTS = f"[{', '.join(f'count(*) - count({nan_to_null(name)})' for name in MONITORED_COLUMNS)}]"
_DISTINCT_COUNTS = f"[{', '.join(f'count(DISTINCT {nan_to_null(name)})' for name in MONITORED_COLUMNS)}]"
_MISSING_CELLS = "list_sum(gaps)::BIGINT"
_COLUMNS_WITH_MISSING_VALUES = "len(list_filter(gaps, lambda n: n > 0))"
_QUALITY_SCORE = f"if(n_rows = 0, 1, round_even(10000 * (22 * n_rows - {_MISSING_CELLS}) / (22 * n_rows), 0) / 10000)"

OVERALL_QUALITY = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, n_rows, {_MISSING_CELLS} AS missing_cells,
        {_COLUMNS_WITH_MISSING_VALUES} AS columns_with_missing,
        len(list_filter(value_counts, lambda n: n = 0)) AS empty_columns,
        len(list_filter(value_counts, lambda n: n = 1)) AS constant_columns,
        n_rows - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(map(nan_to_null, MONITORED_COLUMNS))} FROM {table}))
            AS duplicate_rows,
        {_QUALITY_SCORE} AS quality_score
    FROM (SELECT count(*) AS n_rows, {_MISSING_COUNTS} AS gaps, {_DISTINCT_COUNTS} AS value_counts FROM {table})"""
    for side, table in _TABLES_BY_SIDE.items()
)

DAILY_QUALITY = f"""
SELECT log_day, n_rows, {_MISSING_CELLS} AS missing_values_count, {_COLUMNS_WITH_MISSING_VALUES} AS schema_errors,
    {_QUALITY_SCORE} AS data_quality_score
FROM (SELECT logged_ts::DATE AS log_day, count(*) AS n_rows, {_MISSING_COUNTS} AS gaps
      FROM {_LOG} WHERE logged_ts IS NOT NULL GROUP BY log_day)
"""


def _two_sided_p_value(z: str) -> str:
    """Build SQL for the two-sided normal p-value of ``z >= 0``, using Simpson's rule over ``[z, z + 10]``."""
    term = f"if(i IN (0, 10000), 1, if(i % 2 = 1, 4, 2)) * exp(-pow({z} + i / 1000, 2) / 2)"
    return f"list_sum(list_transform(range(10001), lambda i: {term})) / 3000 * sqrt(2 / pi())"


def _drift_tests_cte(current_query: str) -> str:
    """Build the ``tests`` CTE, which runs every drift test on every column.

    ``current_query`` must identify each row's window in a column named ``w``.
    """
    return f"""
    current_rows AS MATERIALIZED ({current_query}),
    window_columns AS (SELECT w, unnest({list(MONITORED_COLUMNS)}) AS column_name
        FROM (SELECT DISTINCT w FROM current_rows)),
    baseline_cells AS ({unpivot("train_matrix", MONITORED_COLUMNS, finite_or_null("{}"))}),
    counts AS (
        SELECT w, column_name, v, sum(r) AS r, sum(c) AS c FROM (
            SELECT w, column_name, v, r, 0 AS c
            FROM (SELECT column_name, v, count(*) AS r FROM baseline_cells GROUP BY ALL)
                JOIN window_columns USING (column_name)
            UNION ALL SELECT *, 0, 1 FROM ({unpivot("current_rows", MONITORED_COLUMNS, finite_or_null("{}"), "w, ")})
        ) WHERE v IS NOT NULL GROUP BY ALL
    ),
    shares AS (
        SELECT *, r / nullif(sum(r) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q,
            abs(sum(r) OVER upto / sum(r) OVER whole - sum(c) OVER upto / sum(c) OVER whole) AS gap,
            lead(v) OVER upto - v AS step
        FROM counts WINDOW whole AS (PARTITION BY w, column_name), upto AS (PARTITION BY w, column_name ORDER BY v)
    ),
    measured AS (
        SELECT w, column_name, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur, count(*) AS n_distinct,
            coalesce(sum(gap * step), 0) AS distance, max(gap) AS ks,
                ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS ks_scaled,
            sqrt(greatest(sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
                + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2, 0)) AS js,
            if(min(r) = 0, NULL, n_cur * sum(pow(q - p, 2) / p)) AS chi,
            arg_max(p, v) AS share_ref, arg_max(q, v) AS share_cur, arg_max(r + c, v) / (n_ref + n_cur) AS pooled,
            if(n_distinct = 1, 0, (share_cur - share_ref) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))) AS z
        FROM shares GROUP BY w, column_name
    ),
    tails AS (
        SELECT *, distance / greatest(deviation, 0.001) AS wasserstein, {_two_sided_p_value("abs(z)")} AS z_tail,
            if(ks_scaled < 0.1, 1, 2 * list_sum(
                list_transform(range(1, 200), lambda k: pow(-1, k - 1) * exp(-2 * pow(k * ks_scaled, 2))))) AS ks_tail,
            CASE n_distinct WHEN 3 THEN exp(-chi / 2) WHEN 5 THEN exp(-chi / 2) * (1 + chi / 2)
                ELSE {_two_sided_p_value("sqrt(chi)")} + sqrt(2 * chi / pi()) * exp(-chi / 2) END AS chi_tail
        FROM measured
        LEFT JOIN (SELECT column_name, stddev_pop(v) AS deviation FROM baseline_cells GROUP BY ALL) USING (column_name)
    ),
    tests AS (
        SELECT * REPLACE (coalesce(n_ref, 0) AS n_ref, coalesce(n_cur, 0) AS n_cur,
            coalesce(n_distinct, 0) AS n_distinct),
            if(ks_tail >= 1e-9, ks_tail, 0) AS ks_p, if(chi_tail >= 1e-9, chi_tail, 0) AS chi_p,
            if(z_tail >= 1e-9, z_tail, 0) AS z_p
        FROM window_columns LEFT JOIN tails USING (w, column_name)
    )"""


def _full_log_test_query(select_list: str, condition: str = "true") -> str:
    return f"""WITH {_drift_tests_cte(f"SELECT 0 AS w, * FROM {_LOG}")}
        SELECT column_name, n_ref, n_cur, {select_list} FROM tests WHERE n_ref > 0 AND n_cur > 0 AND {condition}"""


WASSERSTEIN_DISTANCES = _full_log_test_query(
    "distance, wasserstein AS score, score >= 0.1 AS drifted"
)

JENSEN_SHANNON_DISTANCES = _full_log_test_query(
    "n_distinct, js AS score, score >= 0.1 AS drifted", "n_distinct <= 5"
)

KOLMOGOROV_SMIRNOV_TESTS = _full_log_test_query(
    "ks AS statistic, ks_p AS p_value, p_value < 0.05 AS drifted"
)

CHI_SQUARE_TESTS = _full_log_test_query(
    "n_distinct, chi AS statistic, chi_p AS p_value, p_value < 0.05 AS drifted",
    "n_distinct BETWEEN 3 AND 5",
)

PROPORTION_TESTS = _full_log_test_query(
    "share_ref, share_cur, z AS statistic, z_p AS p_value, p_value < 0.05 AS drifted",
    "n_distinct <= 2",
)


def _selected_tests_cte(current_query: str) -> str:
    return f"""{_drift_tests_cte(current_query)},
    chosen AS (
        SELECT w, column_name, n_ref, n_cur, n_distinct,
            CASE WHEN n_ref = 0 OR n_cur = 0 THEN NULL
                 WHEN n_ref > 1000 THEN if(n_distinct > 5, 'wasserstein', 'jensen_shannon')
                 WHEN n_distinct > 5 THEN 'ks' WHEN n_distinct >= 3 THEN 'chi_square' ELSE 'z_test' END AS test_name,
            CASE test_name WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN js WHEN 'ks' THEN ks_p
                 WHEN 'chi_square' THEN chi_p WHEN 'z_test' THEN z_p END AS score,
            coalesce(if(n_ref > 1000, score >= 0.1, score < 0.05), false) AS drifted
        FROM tests
    )"""


def _monitor_metrics_query(current_query: str) -> str:
    return f"""
    WITH {_selected_tests_cte(current_query)},
    drift AS (
        SELECT w, count(*) FILTER (drifted) AS n_drifted_features,
            round(n_drifted_features / 22, 4) AS feature_drift_share,
            max(score) FILTER (column_name = 'salary_usd') AS prediction_drift_score,
            max(drifted) FILTER (column_name = 'salary_usd') AS prediction_drift_detected
        FROM chosen GROUP BY w
    ),
    metrics AS (
        SELECT w, (SELECT count(*) FROM train_matrix) AS n_reference_rows, n_rows AS n_current_rows,
            {_QUALITY_SCORE} AS data_quality_score, {_MISSING_CELLS} AS missing_values_count,
            {_COLUMNS_WITH_MISSING_VALUES} AS schema_errors, feature_drift_share >= 0.5 AS feature_drift_detected,
                drift.* EXCLUDE (w)
        FROM (SELECT w, count(*) AS n_rows, {_MISSING_COUNTS} AS gaps FROM current_rows GROUP BY w) JOIN drift USING (w)
    )
    SELECT if(notes = 'healthy', 'HEALTHY', 'DRIFT_DETECTED') AS status, * EXCLUDE (notes),
        notes <> 'healthy' AS alert_triggered, notes
    FROM (SELECT *, {ALERT_MESSAGE} AS notes FROM metrics WHERE n_reference_rows > 0)"""


_CURRENT_WINDOW = f"SELECT 0 AS w, * FROM ({LAST_SEVEN_DAYS})"

COLUMN_DRIFT = (
    f"WITH {_selected_tests_cte(_CURRENT_WINDOW)} SELECT * EXCLUDE (w) FROM chosen"
)

MONITOR_METRICS = (
    f"SELECT * EXCLUDE (w) FROM ({_monitor_metrics_query(_CURRENT_WINDOW)})"
)

_TRAILING_WINDOWS = f"""
SELECT w, entries.* FROM (SELECT logged_ts::DATE AS w, max(logged_ts) AS newest FROM {_LOG} GROUP BY w)
JOIN {_LOG} AS entries ON logged_ts BETWEEN newest - INTERVAL 7 DAY AND newest"""

MONITOR_HISTORY = f"""
SELECT w AS run_day, n_current_rows, data_quality_score, missing_values_count, n_drifted_features, feature_drift_share,
    prediction_drift_score, alert_triggered
FROM ({_monitor_metrics_query(_TRAILING_WINDOWS)})
"""

_SLIDING_WINDOWS = f"SELECT logged_ts::DATE - unnest(range(7))::INT AS w, * FROM {_LOG} WHERE logged_ts IS NOT NULL"

WINDOW_DRIFT = f"""
WITH {_selected_tests_cte(_SLIDING_WINDOWS)}
SELECT w::TIMESTAMP AS window_start, column_name, n_cur, test_name, score, drifted FROM chosen
"""

_CATEGORICAL_COLUMNS = ("company_location", "experience_level", "job_title", "industry")


def _category_counts_query(table: str, skills_expr: str) -> str:
    return f"""SELECT column_name, v, count(*) AS n FROM (
            {unpivot(table, _CATEGORICAL_COLUMNS)}
            UNION ALL SELECT 'required_skills', nullif({normalize_text("skill")}, '')
                FROM (SELECT unnest({skills_expr}) AS skill FROM {table})
        ) WHERE v IS NOT NULL GROUP BY ALL"""


CATEGORY_DRIFT = f"""
WITH asked AS (SELECT DISTINCT * FROM score_requests),
counts AS (
    SELECT column_name, coalesce(posted.n, 0) AS r, coalesce(requested.n, 0) AS c
    FROM ({_category_counts_query("postings", "string_split(required_skills, ',')")}) AS posted
    FULL JOIN ({_category_counts_query("asked", "required_skills")}) AS requested USING (column_name, v)
),
shares AS (
    SELECT *, r / nullif(sum(r) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, sum(r)::BIGINT AS n_ref, sum(c)::BIGINT AS n_cur, sum(if(r = 0, q, 0)) AS unseen_share,
    sqrt(greatest(sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2, 0)) AS score,
    score >= 0.1 AS drifted
FROM shares WHERE p + q IS NOT NULL GROUP BY column_name
"""

BINNED_DISTRIBUTIONS = f"""
WITH cells AS (
    SELECT column_name, v, true AS in_ref FROM ({unpivot("train_matrix", MONITORED_COLUMNS, "{}::DOUBLE")})
    UNION ALL SELECT column_name, v, false FROM ({unpivot(f"({LAST_SEVEN_DAYS})", MONITORED_COLUMNS, "{}::DOUBLE")})
), usable AS (
    SELECT * FROM cells WHERE isfinite(v)
), spans AS (
    SELECT column_name, count(DISTINCT v) <= 5 AS few, min(v) AS low, max(v) AS high, (max(v) - min(v)) / 10 AS width,
        count(*) FILTER (in_ref) AS all_ref, count(*) FILTER (NOT in_ref) AS all_cur
    FROM usable GROUP BY ALL
), bins AS (
    SELECT DISTINCT column_name, dense_rank() OVER (PARTITION BY column_name ORDER BY v) - 1 AS bin_no,
        v AS bin_start, v AS bin_end, v AS reach
    FROM usable JOIN spans USING (column_name) WHERE few
    UNION ALL
    SELECT column_name, i, low + i * width, if(i = 9, high, low + (i + 1) * width), low + (i - 1e-9) * width
    FROM spans, range(10) AS numbers(i) WHERE NOT few
), placed AS (
    SELECT usable.column_name, bin_no, in_ref
    FROM usable ASOF JOIN bins ON usable.column_name = bins.column_name AND v >= reach
)
SELECT column_name, bin_no::INTEGER AS bin_no, bin_start, bin_end,
    count(*) FILTER (in_ref) AS n_ref, count(*) FILTER (NOT in_ref) AS n_cur,
    n_ref / nullif(all_ref, 0) AS share_ref, n_cur / nullif(all_cur, 0) AS share_cur
FROM bins JOIN spans USING (column_name) LEFT JOIN placed USING (column_name, bin_no)
GROUP BY column_name, bin_no, bin_start, bin_end, all_ref, all_cur
"""
