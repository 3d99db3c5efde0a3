"""The preparation queries as DuckDB SQL."""

from wagemill.queries.shared_sql import (
    DAYS_OPEN,
    EMPLOYMENT_LABEL,
    ENGINEERED_FEATURE_EXPRS,
    FIRST_COMPLETE_POSTINGS,
    REMOTE_LABEL,
    REQUEST_INPUTS,
    finite_or_null,
    unpivot,
    strip_whitespace,
)
from wagemill.schema import FEATURES, MONITORED_COLUMNS
from wagemill.schema import SALARY_FEATURES as GROUPS

_NUMERIC_INPUTS = ("years_experience", "remote_ratio", "benefits_score")
_NUMERIC_FEATURES = (*GROUPS.numeric, *GROUPS.ordinal, *GROUPS.flags)

DEDUPLICATED_POSTINGS = FIRST_COMPLETE_POSTINGS

CLEAN_POSTINGS = f"SELECT * EXCLUDE (job_id, job_description_length, company_name) FROM ({FIRST_COMPLETE_POSTINGS})"

CLEANING_COUNTS = f"""
SELECT n_rows, n_rows - n_jobs AS repeats_removed, n_jobs - rows_kept AS incomplete_removed, rows_kept
FROM (SELECT (SELECT count(*) FROM postings) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT job_id FROM postings)) AS n_jobs,
             (SELECT count(*) FROM ({FIRST_COMPLETE_POSTINGS})) AS rows_kept)
"""


def _with_engineered_features(table: str) -> str:
    skills_expr = f"list_filter(string_split(required_skills, ','), lambda piece: {strip_whitespace('piece')} <> '')"
    return f"""
        SELECT *, if({DAYS_OPEN} >= 0, {DAYS_OPEN}, NULL) AS days_open, {ENGINEERED_FEATURE_EXPRS}
        FROM (SELECT *, coalesce(len({skills_expr}), 0) AS num_skills FROM {table})"""


ENGINEERED_FEATURES = f"""
SELECT row_no, days_open, num_skills, exp_x_skills, benefits_x_exp, experience_encoded, same_country,
    {", ".join(GROUPS.flags)}
FROM ({_with_engineered_features("postings")})
"""

ONE_HOT_INDICATORS = f"""
WITH labelled AS (
    SELECT row_no, 'emp_' AS prefix, {EMPLOYMENT_LABEL} AS tag FROM postings
    UNION ALL SELECT row_no, 'remote_', {REMOTE_LABEL} FROM postings
),
kept AS (
    SELECT prefix, tag AS kept_tag FROM (SELECT DISTINCT prefix, tag FROM labelled)
    QUALIFY tag > min(tag) OVER (PARTITION BY prefix)
)
SELECT row_no, prefix || kept_tag AS indicator_name, tag IS NOT DISTINCT FROM kept_tag AS is_set
FROM labelled JOIN kept USING (prefix)
"""


def _transform_numeric_inputs(template: str) -> str:
    input_exprs = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in _NUMERIC_INPUTS
    )
    output_exprs = ", ".join(
        f"{template.replace('{}', name)} AS {name}" for name in _NUMERIC_INPUTS
    )
    return f"WITH known AS (SELECT row_no, {input_exprs} FROM postings) SELECT row_no, {output_exprs} FROM known"


_LOWER_FENCE = "quantile_cont({}, 0.25) - 1.5 * (quantile_cont({}, 0.75) - quantile_cont({}, 0.25))"
_UPPER_FENCE = "quantile_cont({}, 0.75) + 1.5 * (quantile_cont({}, 0.75) - quantile_cont({}, 0.25))"

MEDIAN_IMPUTED = _transform_numeric_inputs(
    "coalesce({}, (SELECT median({}) FROM known), 0)"
)

CLIPPED = _transform_numeric_inputs(
    f"""if({{}} IS NULL, NULL,
        least(greatest({{}}, (SELECT {_LOWER_FENCE} FROM known)), (SELECT {_UPPER_FENCE} FROM known)))"""
)

STANDARDIZED = _transform_numeric_inputs(
    "({} - (SELECT avg({}) FROM known)) / (SELECT if(min({}) = max({}), 1, stddev_pop({})) FROM known)"
)

_MODE = "(SELECT {} FROM postings WHERE {} IS NOT NULL GROUP BY {} ORDER BY count(*) DESC, {} LIMIT 1)"
_MODE_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, {_MODE.replace('{}', name)}, '') AS {name}"
    for name in GROUPS.categorical
)

MODE_IMPUTED = f"SELECT row_no, {_MODE_IMPUTED_COLUMNS} FROM postings"

_ENCODED_COLUMNS = ", ".join(
    f"max(code) FILTER (column_name = '{name}') AS {name}_encoded"
    for name in GROUPS.categorical
)

ENCODED_REQUESTS = f"""
WITH vocabulary AS (
    SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS learned
    FROM (SELECT DISTINCT * FROM ({unpivot("postings", GROUPS.categorical)}) WHERE v IS NOT NULL)
),
coded AS (
    SELECT request_id, column_name, if(v IS NULL, NULL, coalesce(learned, -1)) AS code
    FROM ({unpivot("score_requests", GROUPS.categorical, keep="request_id, ")})
        LEFT JOIN vocabulary USING (column_name, v)
)
SELECT request_id, {_ENCODED_COLUMNS} FROM coded GROUP BY request_id
"""


def _modes_query(unpivoted_table: str) -> str:
    return f"""SELECT column_name, v AS fill FROM {unpivoted_table} WHERE v IS NOT NULL GROUP BY column_name, v
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1"""


def _fitted_state_cte(train_condition: str) -> str:
    return f"""
    inputs AS ({_with_engineered_features(f"({FIRST_COMPLETE_POSTINGS})")}),
    train AS (SELECT * FROM inputs WHERE {train_condition}),
    numbers AS ({unpivot("train", _NUMERIC_FEATURES, finite_or_null("{}"))}),
    texts AS ({unpivot("train", GROUPS.categorical)}),
    number_fills AS (
        SELECT column_name, median(v) AS fill FROM numbers WHERE column_name NOT IN {GROUPS.flags} GROUP BY column_name
        UNION ALL SELECT * FROM ({_modes_query("numbers")}) WHERE column_name IN {GROUPS.flags}
    ),
    filled_numbers AS (
        SELECT column_name, coalesce(v, fill, 0) AS v, coalesce(fill, 0) AS fill
        FROM numbers LEFT JOIN number_fills USING (column_name)
    ),
    filled_texts AS (
        SELECT column_name, coalesce(v, fill, '') AS v, coalesce(fill, '') AS fill
        FROM texts LEFT JOIN ({_modes_query("texts")}) USING (column_name)
    ),
    fences AS (
        SELECT column_name, {_LOWER_FENCE.replace("{}", "v")} AS lower_fence,
            {_UPPER_FENCE.replace("{}", "v")} AS upper_fence
        FROM filled_numbers WHERE column_name IN {GROUPS.numeric} GROUP BY column_name
    ),
    vocabulary AS (
        SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS code,
            count(*) OVER (PARTITION BY column_name) AS n_categories
        FROM (SELECT DISTINCT column_name, v FROM filled_texts)
    ),
    unscaled AS (
        SELECT column_name AS feature, fill AS fill_number, lower_fence, upper_fence,
            least(greatest(v, lower_fence), upper_fence) AS x
        FROM filled_numbers LEFT JOIN fences USING (column_name)
        UNION ALL BY NAME
        SELECT column_name || '_encoded' AS feature, fill AS fill_text, n_categories, code AS x
        FROM filled_texts JOIN vocabulary USING (column_name, v)
    ),
    state AS (
        SELECT feature, fill_number, fill_text, lower_fence, upper_fence, n_categories,
            avg(x) AS mean_value, if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value
        FROM unscaled GROUP BY ALL
    )"""


def _transform_query(table: str, key: str) -> str:
    scaled_expr = "max((x - mean_value) / scale_value)"
    feature_exprs = ", ".join(
        f"{scaled_expr} FILTER (feature = '{name}') AS {name}" for name in FEATURES
    )
    return f"""
    SELECT {key}, {feature_exprs} FROM (
        SELECT {key}, state.*, least(greatest(coalesce(v, fill_number), lower_fence), upper_fence) AS x
        FROM ({unpivot(table, _NUMERIC_FEATURES, finite_or_null("{}"), f"{key}, ")}) JOIN state ON feature = column_name
        UNION ALL
        SELECT {key}, state.*, coalesce(code, -1)
        FROM ({unpivot(table, GROUPS.categorical, keep=f"{key}, ")}) AS cells
        JOIN state ON feature = cells.column_name || '_encoded'
        LEFT JOIN vocabulary ON vocabulary.column_name = cells.column_name
            AND vocabulary.v = coalesce(cells.v, fill_text)
    ) GROUP BY {key}"""


FITTED_STATE = f"WITH {_fitted_state_cte('true')} SELECT * FROM state"

SCALED_REQUESTS = f"WITH {_fitted_state_cte('true')}, asked AS ({REQUEST_INPUTS}) {_transform_query('asked', 'request_id')}"

# The train/test split is random, so this query reads it from the table train_rows(row_no).
MATRICES_FOR_SPLIT = f"""
WITH {_fitted_state_cte("row_no IN (SELECT row_no FROM train_rows)")}
SELECT row_no, if(row_no IN (SELECT row_no FROM train_rows), 'train', 'test') AS split_name,
    scaled.* EXCLUDE (row_no), salary_usd
FROM ({_transform_query("inputs", "row_no")}) AS scaled JOIN postings USING (row_no)
"""


def _matrix_checks_query(split: str, min_rows: int) -> str:
    unpivot_query = unpivot(f"{split}_matrix", MONITORED_COLUMNS, "{}::DOUBLE")
    return f"""
    SELECT '{split}_not_empty' AS check_name, count(*)::DOUBLE AS observed, observed > 0 AS success FROM {split}_matrix
    UNION ALL SELECT '{split}_min_rows', count(*) AS n, n >= {min_rows} FROM {split}_matrix
    UNION ALL SELECT '{split}_no_nulls', count(*) FILTER (v IS NULL OR isnan(v)) AS n, n = 0 FROM ({unpivot_query})
    UNION ALL SELECT '{split}_no_infinite', count(*) FILTER (isinf(v)) AS n, n = 0 FROM ({unpivot_query})
    UNION ALL SELECT '{split}_all_numeric', count(*) AS n, n = 0 FROM (DESCRIBE {split}_matrix)
        WHERE column_type NOT IN ('BIGINT', 'DOUBLE')"""


MATRIX_CHECKS = f"""
WITH layouts AS (
    SELECT (SELECT list(column_name) FROM (DESCRIBE train_matrix)) AS in_train,
           (SELECT list(column_name) FROM (DESCRIBE test_matrix)) AS in_test
),
facts AS (
    SELECT 'columns_match' AS check_name, in_train = in_test AS holds FROM layouts
    UNION ALL SELECT 'target_exists', 'salary_usd' IN in_train AND 'salary_usd' IN in_test FROM layouts
)
{_matrix_checks_query("train", 100)} UNION ALL {_matrix_checks_query("test", 20)}
UNION ALL SELECT check_name, holds::INT, holds FROM facts
UNION ALL SELECT 'target_no_negatives', min(salary_usd) AS x, coalesce(x >= 0, false) FROM train_matrix
UNION ALL SELECT 'target_has_variance', stddev_samp(salary_usd) AS x, coalesce(x > 0, false) FROM train_matrix
"""

SPLIT_SIZES = """
SELECT count(*) AS train_size, (SELECT count(*) FROM test_matrix) AS test_size,
    (SELECT count(*) - 2 FROM (DESCRIBE train_matrix)) AS feature_count, 'salary_usd' AS target_name,
    avg(salary_usd) AS train_salary_mean, stddev_samp(salary_usd) AS train_salary_std
FROM train_matrix
"""
