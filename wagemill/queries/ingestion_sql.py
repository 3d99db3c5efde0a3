"""DuckDB SQL equivalents of the ingestion queries."""

from wagemill.queries.shared_sql import DAYS_OPEN, as_date, nan_to_null, normalize_text
from wagemill.schema import POSTING_COLUMNS, POSTING_TYPES

_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_FIELD_PATTERN = '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_QUOTED_FIELD_PATTERN = '^"((?:[^"]|"")*)"(.*)$'

_PARSED_LINES_CTE = f"""
lines AS (
    SELECT line_no, file_name, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        NOT regexp_full_match(',' || line_text, '(?:,{_FIELD_PATTERN})*') AS unclosed,
        list_transform(regexp_extract_all(',' || line_text, ',{_FIELD_PATTERN}', 1), lambda f: if(starts_with(f, '"'),
            replace(regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 2), f)) AS fields
    FROM posting_lines WHERE line_text <> ''
),
headers AS (
    SELECT file_name,
        if(unclosed, [], list_transform(fields, lambda f: replace({normalize_text("f")}, ' ', '_'))) AS header
    FROM lines WHERE is_header
),
records AS (
    SELECT line_no, file_name, header, fields, unclosed OR len(fields) > len(header) AS malformed
    FROM lines JOIN headers USING (file_name) WHERE NOT is_header
)"""


def _cast_field(name: str, data_type: str) -> str:
    text = f"if(malformed, NULL, nullif(fields[list_position(header, '{name}')], ''))"
    cast_exprs = {
        "string": text,
        "double": f"if(regexp_full_match({text}, '{_DECIMAL_PATTERN}'), try_cast({text} AS DOUBLE), NULL)",
        "bigint": rf"try_cast(regexp_extract({text}, '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)",
    }
    return f"{cast_exprs[data_type]} AS {name}"


TYPED_RECORDS = f"""
WITH {_PARSED_LINES_CTE}
SELECT line_no, file_name, malformed, {", ".join(_cast_field(*column) for column in POSTING_TYPES.items())}
FROM records
"""

HEADER_DIFFERENCES = f"""
WITH {_PARSED_LINES_CTE},
files AS (
    SELECT file_name, coalesce(header, []) AS header, {list(POSTING_COLUMNS)} AS expected
    FROM (SELECT DISTINCT file_name FROM posting_lines) LEFT JOIN headers USING (file_name)
),
differences AS (
    SELECT file_name,
        list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))) AS missing_names,
        list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(expected, name)))) AS extra_names
    FROM files
)
SELECT *, len(missing_names) + len(extra_names) = 0 AS success FROM differences
"""

INFERRED_TYPES = f"""
WITH {_PARSED_LINES_CTE},
header_fields AS (SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS field_no
    FROM headers),
cells AS (
    SELECT file_name, field_no, column_name, line_no, nullif(fields[field_no], '') AS v
    FROM header_fields LEFT JOIN (SELECT * FROM records WHERE NOT malformed) USING (file_name)
)
SELECT file_name, field_no::INT AS field_no, column_name, count(v) AS n_filled,
    CASE WHEN count(line_no) = 0 THEN 'VARCHAR(1024)'
         WHEN bool_and(regexp_full_match(coalesce(v, ''), '[+-]?[0-9]{{1,18}}')) THEN 'BIGINT'
         WHEN bool_and(lower(coalesce(v, '')) IN ('true', 'false')) THEN 'BOOLEAN'
         WHEN bool_and(regexp_full_match(coalesce(v, '0'), '{_DECIMAL_PATTERN}')) THEN 'DOUBLE'
         ELSE 'VARCHAR(1024)' END AS sql_type
FROM cells GROUP BY file_name, field_no, column_name
"""

_REQUIRED_COLUMNS = (
    "job_id",
    "job_title",
    "salary_usd",
    "experience_level",
    "employment_type",
    "company_location",
)
_VIOLATION_CONDITIONS = {
    **{("not_null", name): f"{name} IS NULL" for name in _REQUIRED_COLUMNS},
    ("in_set", "experience_level"): "experience_level NOT IN ('EN', 'MI', 'SE', 'EX')",
    ("in_set", "employment_type"): "employment_type NOT IN ('FT', 'PT', 'CT', 'FL')",
    ("in_set", "company_size"): "company_size NOT IN ('S', 'M', 'L')",
    ("in_set", "remote_ratio"): "remote_ratio NOT IN (0, 50, 100)",
    ("between", "salary_usd"): "salary_usd NOT BETWEEN 5000 AND 1000000",
    ("between", "years_experience"): "years_experience NOT BETWEEN 0 AND 50",
    (
        "between",
        "benefits_score",
    ): f"{nan_to_null('benefits_score')} NOT BETWEEN 0 AND 10",
    (
        "between",
        "job_description_length",
    ): "job_description_length NOT BETWEEN 10 AND 50000",
    ("unique", "job_id"): "copies > 1",
}


def _select_violations(rule_name: str, column: str, condition: str) -> str:
    text_expr = "NULL" if POSTING_TYPES[column] == "double" else column
    number_expr = "NULL" if POSTING_TYPES[column] == "string" else column
    return f"""SELECT '{rule_name}' AS rule_name, '{column}' AS column_name, row_no, job_id,
        {text_expr}::VARCHAR AS value_text, {number_expr}::DOUBLE AS value_number FROM counted WHERE {condition}"""


_VIOLATIONS_CTE = f"""
counted AS (SELECT *, count(*) OVER (PARTITION BY job_id) AS copies FROM postings),
findings AS ({" UNION ALL ".join(_select_violations(*check, condition) for check, condition in _VIOLATION_CONDITIONS.items())})"""

CHECK_RESULTS = f"""
WITH {_VIOLATIONS_CTE},
checks(rule_name, column_name) AS (
    VALUES {", ".join(map(str, _VIOLATION_CONDITIONS))}, ('not_null', 'batch_id'), ('not_null', 'ingested_at')
),
tallies AS (
    SELECT rule_name, column_name, (SELECT count(*) FROM postings) AS element_count, count(row_no) AS unexpected_count
    FROM checks LEFT JOIN findings USING (rule_name, column_name) GROUP BY rule_name, column_name
)
SELECT *, 100 * unexpected_count / greatest(element_count, 1) AS unexpected_percent, unexpected_count = 0 AS success
FROM tallies
UNION ALL SELECT 'row_count', '*', count(*), NULL, NULL, count(*) BETWEEN 100 AND 500000 FROM postings
UNION ALL SELECT 'columns', '*', count(*), NULL, NULL, true FROM postings
"""

CHECK_SUMMARY = f"""
SELECT bool_and(results.success) AS success, count(*) AS total_checks, count(*) FILTER (results.success) AS passed,
    count(*) FILTER (NOT results.success) AS failed,
    coalesce(list_sort(list(rule_name || ':' || column_name) FILTER (NOT results.success)), []) AS failures
FROM ({CHECK_RESULTS}) AS results
"""

VIOLATION_SAMPLES = f"""
WITH {_VIOLATIONS_CTE}
SELECT rule_name, column_name, row_number() OVER (PARTITION BY rule_name, column_name ORDER BY row_no) AS rank_no,
    row_no, value_text, value_number
FROM findings QUALIFY rank_no <= 20
"""

VIOLATIONS_BY_POSTING = f"""
WITH {_VIOLATIONS_CTE}
SELECT row_no, job_id, list_sort(list(rule_name || ':' || column_name)) AS violations
FROM findings GROUP BY row_no, job_id
"""

INVALID_DATE_RANGES = f"""
SELECT * FROM (
    SELECT row_no, job_id,
        CASE WHEN (posting_date IS NOT NULL AND {as_date("posting_date")} IS NULL)
                OR (application_deadline IS NOT NULL AND {as_date("application_deadline")} IS NULL) THEN 'unreadable'
             WHEN {DAYS_OPEN} = 0 THEN 'same_day' WHEN {DAYS_OPEN} < 0 THEN 'reversed' END AS problem,
        {DAYS_OPEN} AS days_open
    FROM postings
) WHERE problem IS NOT NULL
"""

DUPLICATE_COUNTS = f"""
WITH bare AS (SELECT * EXCLUDE (row_no) REPLACE ({nan_to_null("benefits_score")} AS benefits_score) FROM postings),
versions AS (SELECT DISTINCT * FROM bare),
repeated AS (SELECT count(*) AS n FROM bare GROUP BY job_id HAVING n > 1)
SELECT (SELECT count(*) FROM bare) AS n_rows,
    (SELECT count(*) FROM bare) - (SELECT count(*) FROM versions) AS duplicate_rows,
    (SELECT count(*) FROM repeated) AS repeated_ids,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM repeated) AS rows_with_repeated_id,
    (SELECT count(*) FROM (SELECT job_id FROM versions GROUP BY job_id HAVING count(*) > 1)) AS conflicting_ids
"""
