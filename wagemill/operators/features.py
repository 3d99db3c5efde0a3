"""Feature engineering for the model, and derived columns for the analyst view of postings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    inline,
    lit,
    lower,
    sequence,
    struct,
    try_multiply,
    when,
)

from wagemill.functions import jobs
from wagemill.functions.numbers import finite_or_null, to_indicator
from wagemill.functions.text import map_values, strip, normalize_text
from wagemill.functions.times import days_between
from wagemill.operators.counts import as_string_columns, count_values
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import with_rank
from wagemill.schema import SALARY_FEATURES, TARGET, require_columns
from wagemill.session import materialize

ENGINEERED_COLUMNS = (
    "days_open",
    "num_skills",
    "exp_x_skills",
    "benefits_x_exp",
    "experience_encoded",
    "same_country",
    *SALARY_FEATURES.flags,
)

# Source columns in the postings table for the 21 model features.
FEATURE_SOURCES = (
    "years_experience",
    "remote_ratio",
    "benefits_score",
    "experience_level",
    "employment_type",
    "required_skills",
    "posting_date",
    "application_deadline",
    *SALARY_FEATURES.categorical,
)


def add_engineered_features(
    df: DataFrame, days_open: Column, num_skills: Column
) -> DataFrame:
    """Add the eleven engineered features.

    Postings and requests represent duration and skills differently, so the caller supplies those expressions.
    All other features are computed here for both, to avoid training-serving skew.
    """
    years = col("years_experience")
    return df.withColumns(
        {"days_open": days_open, "num_skills": num_skills}
    ).withColumns(
        {
            "exp_x_skills": try_multiply(years, col("num_skills")),
            "benefits_x_exp": finite_or_null(col("benefits_score")) * years,
            "experience_encoded": jobs.seniority_rank(col("experience_level")),
            "same_country": to_indicator(
                col("company_location") == col("employee_residence")
            ),
            **jobs.employment_flags(col("employment_type")),
            **jobs.remote_flags(col("remote_ratio")),
        }
    )


def build_posting_features(postings: DataFrame) -> DataFrame:
    """Add the engineered features to postings. ``days_open`` is null if the deadline precedes the posting date."""
    require_columns(postings, FEATURE_SOURCES, "the postings table")
    days = col("days_open")
    with_duration_df = postings.withColumn(
        "days_open", days_between(col("posting_date"), col("application_deadline"))
    )
    num_skills = jobs.count_skills_in_text(col("required_skills"))
    return add_engineered_features(with_duration_df, when(days >= 0, days), num_skills)


def build_analyst_view(postings: DataFrame) -> DataFrame:
    """Prepare postings for the salary reports: normalize text, map codes to labels and add derived measures.

    Unlike the model features, this view recognizes experience levels only by code and keeps negative durations.
    """
    residence = strip(col("employee_residence"))
    salary = col(TARGET)
    level = col("experience_level")
    skills = col("required_skills")
    return postings.withColumns(
        {
            "job_title": normalize_text(col("job_title")),
            "employee_residence": residence,
            "same_country": to_indicator(residence == col("company_location")),
            "days_open": days_between(col("posting_date"), col("application_deadline")),
            "log_salary": jobs.log_salary(salary),
            "salary_per_year_exp": jobs.salary_per_year(
                salary, col("years_experience")
            ),
            "experience_label": map_values(level, jobs.EXPERIENCE_LABELS),
            "experience_encoded": map_values(level, jobs.SENIORITY_BY_CODE),
            "employment_label": map_values(
                col("employment_type"), jobs.EMPLOYMENT_LABELS
            ),
            "remote_type": map_values(col("remote_ratio"), jobs.REMOTE_LABELS),
            "skills_list": jobs.split_raw_skills(lower(skills)),
            "num_skills": array_size(jobs.split_raw_skills(skills)).cast("bigint"),
        }
    )


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. The comparison is null-safe, so a non-null ``value`` keeps nulls."""
    return df.filter(~col(column).eqNullSafe(value))


def one_hot_long(
    df: DataFrame, key: str, prefixes: Mapping[str, str], drop_first: bool = True
) -> DataFrame:
    """One-hot encode in long format, with columns ``key``, ``indicator_name`` (``<prefix>_<value>``) and ``is_set``.

    Every distinct value of the columns in ``prefixes`` gets an indicator, regardless of cardinality.
    ``drop_first`` omits the indicator for each column's smallest value, since the others imply it.
    """
    categories = (
        count_values(df, as_string_columns(prefixes))
        .select("column_name", "value")
        .dropna()
    )
    vocabulary = materialize(with_rank(categories, ["value"], ["column_name"]))
    cardinalities = dict(vocabulary.groupBy("column_name").count().collect())
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(cardinalities.get(name, 0)).alias("n_values"),
            value.alias("own"),
        )
        for name, value in as_string_columns(prefixes).items()
    ]
    first_rank = 2 if drop_first else 1
    unpivoted_df = df.select(
        col(key).alias("key"), inline(array(*column_structs))
    ).filter(col("n_values") >= first_rank)
    exploded_df = unpivoted_df.withColumn(
        "rank_no", explode(sequence(lit(first_rank), col("n_values").cast("bigint")))
    )
    return lookup_join(
        exploded_df, vocabulary, ["column_name", "rank_no"], ["key"], "inner"
    ).select(
        col("key").alias(key),
        concat(map_values(col("column_name"), prefixes), lit("_"), "value").alias(
            "indicator_name"
        ),
        col("own").eqNullSafe(col("value")).alias("is_set"),
    )


def one_hot(
    df: DataFrame,
    prefixes: Mapping[str, str],
    drop_first: bool = True,
    max_values: int = 1000,
) -> DataFrame:
    """Replace the columns in ``prefixes`` with boolean indicator columns, named as in :func:`one_hot_long`.

    Categories become part of the schema, so more than ``max_values`` of them in total raises ``ValueError``.
    """
    categories = (
        count_values(df, as_string_columns(prefixes))
        .select("column_name", "value")
        .dropna()
    )
    category_rows = categories.limit(max_values + 1).collect()
    if len(category_rows) > max_values:
        raise ValueError(
            f"the columns {list(prefixes)} hold more than {max_values} values; use one_hot_long"
        )
    indicators = {}
    for column, prefix in prefixes.items():
        labels = sorted(row.value for row in category_rows if row.column_name == column)
        for label in labels[1:] if drop_first else labels:
            indicators[f"{prefix}_{label}"] = (
                col(column).cast("string").eqNullSafe(label)
            )
    return df.withColumns(indicators).drop(*prefixes)
