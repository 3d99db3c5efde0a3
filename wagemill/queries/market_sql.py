"""DuckDB SQL equivalents of the market queries."""

from wagemill.queries.shared_sql import (
    DAYS_OPEN,
    EMPLOYMENT_LABEL,
    EXPERIENCE_LABEL,
    REMOTE_LABEL,
    unpivot,
    strip_whitespace,
    normalize_text,
)

_POSTINGS_WITH_NORMALIZED_TITLES = (
    f"(SELECT * REPLACE ({normalize_text('job_title')} AS job_title) FROM postings)"
)
_SAME_COUNTRY = f"{strip_whitespace('employee_residence')} = company_location"
_OVERVIEW_COLUMNS = (
    "job_title",
    "company_location",
    "experience_level",
    "remote_ratio",
)

ANALYST_TABLE = f"""
SELECT row_no, {normalize_text("job_title")} AS job_title, {strip_whitespace("employee_residence")} AS employee_residence,
    if({_SAME_COUNTRY}, 1, 0) AS same_country, {DAYS_OPEN} AS days_open, salary_usd,
    CASE WHEN salary_usd >= 0 THEN ln(1 + salary_usd) END AS log_salary,
    salary_usd / nullif(years_experience + 1, 0) AS salary_per_year_exp,
    {EXPERIENCE_LABEL} AS experience_label, {EMPLOYMENT_LABEL} AS employment_label, {REMOTE_LABEL} AS remote_type,
    string_split(lower(required_skills), ', ') AS skills_list, len(skills_list) AS num_skills
FROM postings WHERE company_location IS DISTINCT FROM 'Ythmark'
"""

MARKET_OVERVIEW = f"""
SELECT column_name, v AS value_text, count(*) AS n_postings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_percent,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS rank_no
FROM ({unpivot("postings", _OVERVIEW_COLUMNS, "{}::VARCHAR")}) WHERE v IS NOT NULL GROUP BY column_name, v
QUALIFY rank_no <= 10 OR column_name IN ('experience_level', 'remote_ratio')
"""

POSTINGS_PREVIEW = "SELECT * FROM postings ORDER BY row_no LIMIT 5"

VALUE_FREQUENCIES = f"""
SELECT column_name, v AS value_text, count(*) AS n_postings,
    if(v IS NULL, NULL, row_number() OVER (PARTITION BY column_name ORDER BY v IS NULL, count(*) DESC, v)) AS rank_no
FROM ({unpivot(_POSTINGS_WITH_NORMALIZED_TITLES, (*_OVERVIEW_COLUMNS, "salary_currency", "employment_type"), "{}::VARCHAR")})
GROUP BY column_name, v
"""

SALARY_BY_LOCATION = """
SELECT company_location, count(*) AS n_postings, avg(salary_usd) AS mean_salary,
    row_number() OVER (ORDER BY avg(salary_usd) DESC NULLS LAST, company_location) AS rank_no
FROM postings WHERE company_location IS NOT NULL GROUP BY company_location
"""

SALARY_BY_EXPERIENCE = f"""
SELECT {EXPERIENCE_LABEL} AS experience_label, count(salary_usd) AS n_salaries, avg(salary_usd) AS mean_salary,
    median(salary_usd::DOUBLE) AS median_salary
FROM postings WHERE experience_label IS NOT NULL GROUP BY experience_label
"""

SALARY_BY_EMPLOYMENT = f"""
SELECT {EMPLOYMENT_LABEL} AS employment_label, count(salary_usd) AS n_salaries, avg(salary_usd) AS mean_salary
FROM postings WHERE employment_label IS NOT NULL GROUP BY employment_label
"""

SALARY_BY_SAME_COUNTRY = f"""
SELECT if({_SAME_COUNTRY}, 'Same Country', 'Different Country') AS country_label, count(*) AS n_postings,
    avg(salary_usd) AS mean_salary
FROM postings GROUP BY country_label
"""

SALARY_BY_SKILL_COUNT = f"""
SELECT {EXPERIENCE_LABEL} AS experience_label, len(string_split(required_skills, ', ')) AS num_skills,
    count(*) AS n_postings, avg(salary_usd) AS mean_salary, min(salary_usd) AS min_salary, max(salary_usd) AS max_salary
FROM postings WHERE experience_label IS NOT NULL AND required_skills IS NOT NULL AND salary_usd IS NOT NULL
GROUP BY experience_label, num_skills
"""

TOP_PAYING_GROUPS = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY avg(salary_usd) DESC, v) AS rank_no,
    v AS value_text, count(*) AS n_salaries, avg(salary_usd) AS mean_salary
FROM ({unpivot(_POSTINGS_WITH_NORMALIZED_TITLES, ("company_location", "industry", "job_title"), keep="salary_usd, ")})
WHERE v IS NOT NULL AND salary_usd IS NOT NULL GROUP BY column_name, v QUALIFY rank_no <= 10
"""

DEMAND_BY_SKILL = f"""
WITH pieces AS (SELECT row_no, salary_usd, unnest(string_split(required_skills, ',')) AS piece FROM postings)
SELECT skill, count(*) AS n_postings, 100 * count(*) / (SELECT count(*) FROM postings) AS share_percent,
    avg(salary_usd) AS mean_salary
FROM (SELECT DISTINCT row_no, salary_usd, {normalize_text("piece")} AS skill FROM pieces) WHERE skill <> '' GROUP BY skill
"""

_SALARY_SCALES_CTE = """
scales AS (
    SELECT 'salary_usd' AS measure, salary_usd::DOUBLE AS v FROM postings WHERE salary_usd IS NOT NULL
    UNION ALL SELECT 'log_salary', ln(1 + salary_usd) FROM postings WHERE salary_usd >= 0
),
boxes AS (
    SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM scales GROUP BY measure
)"""

HISTOGRAMS = f"""
WITH {_SALARY_SCALES_CTE},
spans AS (
    SELECT measure, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low, max(v) + margin AS high
    FROM scales GROUP BY measure
),
numbered AS (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM (SELECT *, unnest([10, 30, 50]) AS n_bins FROM spans)),
bins AS (
    SELECT measure, n_bins, bin_no, low + (high - low) * bin_no / n_bins AS bin_start,
        low + (high - low) * (bin_no + 1) / n_bins AS bin_end
    FROM numbered
)
SELECT *, (SELECT count(*) FROM scales WHERE scales.measure = bins.measure AND v >= bin_start
           AND (v < bin_end OR bin_no = n_bins - 1)) AS n_postings
FROM bins
"""

OUTLIER_COUNTS = f"""
WITH {_SALARY_SCALES_CTE},
counted AS (
    SELECT measure, lower_fence, upper_fence, count(*) FILTER (v < lower_fence OR v > upper_fence) AS n_outliers
    FROM scales JOIN boxes USING (measure) GROUP BY ALL
),
compared AS (SELECT *, measure = 'log_salary' AS logged,
    max(if(measure = 'salary_usd', n_outliers, 0)) OVER () AS raw FROM counted)
SELECT measure, lower_fence, upper_fence,
    if(logged, exp(lower_fence) - 1, lower_fence) AS lower_usd,
        if(logged, exp(upper_fence) - 1, upper_fence) AS upper_usd,
    n_outliers, 100 * n_outliers / (SELECT count(*) FROM postings) AS outlier_percent,
    if(logged, raw - n_outliers, NULL) AS reduction, 100 * reduction / nullif(raw, 0) AS reduction_percent
FROM compared
"""

BOX_PLOTS = f"""
WITH {_SALARY_SCALES_CTE}
SELECT measure, count(*) AS n_values, q1, q2, q3, min(v) FILTER (v >= lower_fence) AS lower_whisker,
    max(v) FILTER (v <= upper_fence) AS upper_whisker, avg(v) AS mean_value, stddev_pop(v) AS std_value
FROM scales JOIN boxes USING (measure) GROUP BY ALL
"""

DENSITY_CURVE = """
WITH salaries AS (SELECT salary_usd::DOUBLE AS v FROM postings WHERE salary_usd IS NOT NULL),
fit AS (
    SELECT min(v) AS low, max(v) AS high, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
        1.059 * least(stddev_samp(v), nullif(iqr, 0) / 1.349) * pow(greatest(count(*), 1), -0.2) AS bandwidth
    FROM salaries
),
points AS (
    SELECT point_no, low - 2 * bandwidth + (high - low + 4 * bandwidth) * point_no / 199 AS salary, bandwidth
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM fit WHERE low < high)
),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((salary - v) / bandwidth, 2) / 2)) FROM salaries)
        / bandwidth / sqrt(2 * pi()) AS height
    FROM points
)
SELECT point_no, salary, bandwidth, if(height < 1e-15, 0, height) AS density FROM curve
"""
