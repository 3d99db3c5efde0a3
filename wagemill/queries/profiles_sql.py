"""The exact profile queries as DuckDB SQL."""

from wagemill.queries.shared_sql import (
    DAYS_OPEN,
    finite_or_null,
    nan_to_null,
    unpivot,
    strip_whitespace,
)
from wagemill.schema import POSTING_TYPES

_NUMERIC_COLUMNS = [
    name for name, data_type in POSTING_TYPES.items() if data_type != "string"
]
_STRING_COLUMNS = [name for name in POSTING_TYPES if name not in _NUMERIC_COLUMNS]
_DERIVED_COLUMNS = [
    "log_salary",
    "salary_per_year_exp",
    "days_open",
    "experience_encoded",
    "same_country",
    "num_skills",
]


def _column_summary_query(name: str, data_type: str) -> str:
    nullable_expr, value = (
        (name, "NULL::DOUBLE")
        if data_type == "string"
        else (nan_to_null(name), finite_or_null(name))
    )
    return f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) - count({nullable_expr}) AS n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_percent,
        avg({value}) AS mean_value, stddev_samp({value}) AS std_value, min({value}) AS min_value, quantile_cont({value}, 0.25) AS q1,
        quantile_cont({value}, 0.5) AS q2, quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value
    FROM postings"""


COLUMN_SUMMARIES = " UNION ALL ".join(
    _column_summary_query(*column) for column in POSTING_TYPES.items()
)

NUMERIC_STATISTICS = f"""
WITH cells AS ({unpivot("postings", _NUMERIC_COLUMNS, finite_or_null("{}"))}),
medians AS (SELECT column_name, median(v) AS middle FROM cells GROUP BY column_name)
SELECT column_name, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
    count(*) FILTER (v = 0) AS n_zeros, count(*) FILTER (v < 0) AS n_negative,
    quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95, median(abs(v - middle)) AS mad,
    CASE WHEN n_values >= 3 THEN if(n_distinct = 1, 0, skewness(v)) END AS skew,
    CASE WHEN n_values >= 4 THEN if(n_distinct = 1, 0, kurtosis(v)) END AS excess_kurtosis
FROM cells JOIN medians USING (column_name) GROUP BY column_name
"""

TEXT_STATISTICS = f"""
WITH cells AS ({unpivot("postings", _STRING_COLUMNS)}),
tops AS (
    SELECT column_name, v AS top_value, count(*) AS top_count FROM cells WHERE v IS NOT NULL GROUP BY column_name, v
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1
)
SELECT column_name, count(v) AS n_values, count(DISTINCT v) AS n_distinct, count(v) FILTER (copies = 1) AS n_once,
    min(length(v)) AS min_length, avg(length(v)) AS mean_length, max(length(v)) AS max_length, top_value, top_count
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, v) AS copies FROM cells) LEFT JOIN tops USING (column_name)
GROUP BY column_name, top_value, top_count
"""

CORRELATIONS = f"""
WITH measures AS (
    SELECT *, CASE WHEN salary_usd >= 0 THEN ln(1 + salary_usd) END AS log_salary,
        salary_usd / nullif(years_experience + 1, 0) AS salary_per_year_exp, {DAYS_OPEN} AS days_open,
        CASE experience_level WHEN 'EN' THEN 0 WHEN 'MI' THEN 1 WHEN 'SE' THEN 2 WHEN 'EX' THEN 4
            END AS experience_encoded,
        if({strip_whitespace("employee_residence")} = company_location, 1, 0) AS same_country,
        len(string_split(required_skills, ', ')) AS num_skills
    FROM postings
),
cells AS ({unpivot("measures", _NUMERIC_COLUMNS + _DERIVED_COLUMNS, finite_or_null("{}"), "row_no, ")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
    {finite_or_null("corr(a.v, b.v)")} AS correlation
FROM cells AS a JOIN cells AS b USING (row_no) GROUP BY column_a, column_b
"""
