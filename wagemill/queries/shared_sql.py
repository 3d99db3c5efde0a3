"""DuckDB SQL fragments shared by the SQL query modules."""

from collections.abc import Iterable

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

EXPERIENCE_LABEL = """CASE experience_level
    WHEN 'EN' THEN 'entry_level' WHEN 'MI' THEN 'mid_level' WHEN 'SE' THEN 'senior' WHEN 'EX' THEN 'executive' END"""
EMPLOYMENT_LABEL = """CASE employment_type
    WHEN 'FT' THEN 'full_time' WHEN 'PT' THEN 'part_time' WHEN 'CT' THEN 'contract' WHEN 'FL' THEN 'freelance' END"""
REMOTE_LABEL = "CASE remote_ratio WHEN 0 THEN 'onsite' WHEN 50 THEN 'hybrid' WHEN 100 THEN 'remote' END"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that strips and lowercases ``expr``."""
    return f"lower({strip_whitespace(expr)})"


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def nan_to_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, replacing NaN with null."""
    return f"CASE WHEN NOT isnan(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def as_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a strict YYYY-MM-DD date, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{DATE}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


def unpivot(
    table: str, columns: Iterable[str], template: str = "{}", keep: str = ""
) -> str:
    """Return SQL that unpivots ``columns`` into ``(column_name, v)`` rows, applying ``template`` to each value."""
    return "\nUNION ALL ".join(
        f"SELECT {keep}'{name}' AS column_name, {template.replace('{}', name)} AS v FROM {table}"
        for name in columns
    )


DAYS_OPEN = (
    f"date_diff('day', {as_date('posting_date')}, {as_date('application_deadline')})"
)

FIRST_COMPLETE_POSTINGS = f"""
SELECT * REPLACE ({nan_to_null("benefits_score")} AS benefits_score)
FROM (SELECT * FROM postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY row_no) = 1)
WHERE salary_usd IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL
"""

ENGINEERED_FEATURE_EXPRS = f"""
    years_experience * num_skills AS exp_x_skills,
    {finite_or_null("benefits_score")} * years_experience AS benefits_x_exp,
    CASE WHEN experience_level IN ('EN', 'entry_level') THEN 0 WHEN experience_level IN ('MI', 'mid_level') THEN 1
         WHEN experience_level IN ('SE', 'senior') THEN 2 WHEN experience_level = 'lead' THEN 3
         WHEN experience_level IN ('EX', 'executive') THEN 4 END AS experience_encoded,
    if(company_location = employee_residence, 1, 0) AS same_country,
    if(employment_type IN ('FT', 'full_time'), 1, 0) AS emp_full_time,
    if(employment_type IN ('PT', 'part_time'), 1, 0) AS emp_part_time,
    if(employment_type IN ('FL', 'freelance'), 1, 0) AS emp_freelance,
    if(remote_ratio = 0, 1, 0) AS remote_onsite,
    if(remote_ratio = 100, 1, 0) AS remote_remote
"""

VALIDATED_REQUESTS = f"""
SELECT * REPLACE (coalesce(salary_currency, 'USD') AS salary_currency,
    coalesce(required_skills, []) AS required_skills),
    coalesce(days_open, {DAYS_OPEN}) AS duration,
    CASE
        WHEN years_experience IS NULL OR remote_ratio IS NULL OR benefits_score IS NULL
            OR experience_level IS NULL OR employment_type IS NULL OR job_title IS NULL
            OR company_location IS NULL OR employee_residence IS NULL OR company_size IS NULL
            OR education_required IS NULL OR industry IS NULL
            OR list_count(required_skills) < len(required_skills) THEN 'missing_field'
        WHEN years_experience NOT BETWEEN 0 AND 50 OR remote_ratio NOT BETWEEN 0 AND 100
            OR benefits_score NOT BETWEEN 0 AND 10 OR days_open NOT BETWEEN 0 AND 3650 THEN 'out_of_range'
        WHEN days_open IS NULL AND (coalesce(posting_date, '') = '' OR coalesce(application_deadline, '') = '')
            THEN 'no_duration'
        WHEN days_open IS NULL AND {DAYS_OPEN} IS NULL THEN 'bad_date'
        WHEN days_open IS NULL AND {DAYS_OPEN} < 0 THEN 'dates_reversed'
        WHEN experience_level NOT IN ('EN', 'MI', 'SE', 'EX', 'entry_level', 'mid_level', 'senior', 'lead', 'executive')
            THEN 'unknown_level'
        ELSE 'ok'
    END AS status
FROM (SELECT DISTINCT * FROM score_requests)
"""

REQUEST_INPUTS = f"""
SELECT * REPLACE (duration AS days_open), {ENGINEERED_FEATURE_EXPRS}
FROM (SELECT *, len(list_filter(required_skills, lambda skill: {strip_whitespace("skill")} <> '')) AS num_skills
      FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok')
"""
