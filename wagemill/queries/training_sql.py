"""The queries on stored predictions and run records as DuckDB SQL."""

from wagemill.queries.shared_sql import nan_to_null
from wagemill.schema import MODEL_INPUTS

FOLD_METRICS = """
SELECT search_id, trial_no, fold_no, count(*) AS n_rows,
    CASE WHEN min(actual) < max(actual) THEN 1 - sum(miss * miss) / (var_pop(actual) * count(*))
         WHEN bool_and(miss = 0) THEN 1 ELSE 0 END AS r2,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(abs(miss) / greatest(abs(actual), pow(2, -52))) AS mape,
    avg(miss) AS mean_residual, least(min(actual), min(predicted)) AS min_value,
    greatest(max(actual), max(predicted)) AS max_value
FROM (SELECT *, actual - predicted AS miss FROM fold_predictions WHERE isfinite(actual) AND isfinite(predicted))
GROUP BY search_id, trial_no, fold_no
"""

RESIDUALS_BY_BAND = """
SELECT search_id, trial_no, floor(predicted / 10000) * 10000 AS band_start, count(*) AS n_rows,
    avg(actual) AS mean_actual, avg(miss) AS mean_residual, min(miss) AS min_residual, max(miss) AS max_residual,
    sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, actual - predicted AS miss FROM fold_predictions WHERE isfinite(actual) AND isfinite(predicted))
GROUP BY search_id, trial_no, band_start
"""

TRIAL_SCORES = f"""
SELECT search_id, trial_no, count(*) AS n_folds, avg(r2) AS r2_mean, stddev_pop(r2) AS r2_std, avg(rmse) AS rmse_mean
FROM ({FOLD_METRICS}) GROUP BY search_id, trial_no
"""

BASELINE_EVALUATIONS = f"""
SELECT * EXCLUDE (trial_no), r2_mean < 0.70 OR rmse_mean > 25000 AS needs_tuning
FROM ({TRIAL_SCORES}) WHERE trial_no = 0
"""

MODEL_SELECTIONS = f"""
WITH best AS (
    SELECT search_id, count(*) OVER (PARTITION BY search_id) AS tried, trial_no AS best_trial_no, rmse_mean AS best_rmse
    FROM ({TRIAL_SCORES}) WHERE trial_no <> 0
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY rmse_mean, trial_no) = 1
)
SELECT search_id, rmse_mean AS baseline_rmse, coalesce(tried, 0) AS n_trials, best_trial_no, best_rmse,
    if(needs_tuning AND best_rmse < rmse_mean, 'tuned', 'baseline') AS model_type
FROM ({BASELINE_EVALUATIONS}) LEFT JOIN best USING (search_id)
"""

_LAST_TEST_RMSE = (
    "list_filter(metrics, lambda metric: metric.name = 'test_rmse')[-1].value"
)

_CANDIDATES = f"""
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY test_rmse NULLS LAST, start_time DESC, run_id) AS rank_no
FROM (SELECT *, {nan_to_null(_LAST_TEST_RMSE)} AS test_rmse FROM model_runs WHERE status = 'FINISHED')
QUALIFY rank_no <= 10
"""

BEST_RUNS = (
    f"SELECT experiment, rank_no, run_id, start_time, test_rmse FROM ({_CANDIDATES})"
)

SERVING_RUNS = f"""
WITH candidates AS ({_CANDIDATES}),
training AS (
    SELECT * FROM candidates WHERE experiment = 'salary_training' AND list_has_any(artifacts, ['model', 'model_file'])
    ORDER BY rank_no LIMIT 1
),
transforms AS (
    SELECT * FROM (
        SELECT run_id, artifacts, 0 AS rank_no, 'training_run' AS origin FROM training
        UNION ALL
        SELECT run_id, artifacts, rank_no, 'preprocessing_run' FROM candidates WHERE experiment = 'salary_preprocessing'
    ) WHERE list_contains(artifacts, 'preprocessor') ORDER BY rank_no LIMIT 1
)
SELECT (SELECT run_id FROM training) AS model_run_id,
    coalesce((SELECT if(list_contains(artifacts, 'model'), 'model', 'model_file') FROM training), 'local')
        AS model_source,
    (SELECT run_id FROM transforms) AS preprocessor_run_id,
    coalesce((SELECT origin FROM transforms), 'local') AS preprocessor_source
"""

RUN_INPUT_CHECKS = f"""
SELECT run_id, len(given) AS n_features,
    CASE WHEN len(given) = 0 THEN 'unknown' WHEN given = expected THEN 'match'
         WHEN len(given) = len(expected) AND list_has_all(given, expected) THEN 'reordered'
             ELSE 'different' END AS verdict,
    list_sort(list_filter(expected, lambda name: NOT list_contains(given, name))) AS missing_names,
    list_sort(list_distinct(list_filter(given, lambda name: NOT list_contains(expected, name)))) AS extra_names
FROM (SELECT run_id, list_filter(coalesce(input_features, []), lambda name: name IS NOT NULL) AS given,
             {list(MODEL_INPUTS)} AS expected FROM model_runs)
"""
