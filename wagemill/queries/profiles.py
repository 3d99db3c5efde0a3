"""Exact and approximate column profiles of the postings table."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import profiling, sketches
from wagemill.operators.features import build_analyst_view
from wagemill.plans.reports import write_profile
from wagemill.plans.workspace import Workspace
from wagemill.schema import TARGET, numeric_columns
from wagemill.sources.tables import read_table

DERIVED_MEASURES = (
    "log_salary",
    "salary_per_year_exp",
    "days_open",
    "experience_encoded",
    "same_country",
    "num_skills",
)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, missing-value count and summary statistics, and write them as JSON."""
    return write_profile(
        _read_postings(spark, data_dir),
        Workspace.scratch(spark, "profile").report("profile"),
    )


def profile_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's inferred type, warnings, extreme values, words and histogram, and write them as JSON."""
    path = Workspace.scratch(spark, "profile").report("full_profile")
    return write_profile(_read_postings(spark, data_dir), path, full=True)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct, zero and negative counts, tail percentiles, dispersion and moments per numeric column."""
    return profiling.profile_numeric_columns(_read_postings(spark, data_dir))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct and singleton counts, length statistics and the most frequent value per string column."""
    return profiling.profile_text_columns(_read_postings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between all numeric and derived posting columns."""
    postings = _read_postings(spark, data_dir)
    return profiling.correlation_matrix(
        build_analyst_view(postings), [*numeric_columns(postings), *DERIVED_MEASURES]
    )


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and outlier fences for each numeric column."""
    postings = _read_postings(spark, data_dir)
    return sketches.approx_quartile_fences(postings, numeric_columns(postings))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each posting column."""
    return sketches.approx_distinct_counts(_read_postings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles, companies, locations and industries that appear in at least 1% of postings."""
    columns = ("job_title", "company_name", "company_location", "industry")
    return sketches.approx_frequent_values(_read_postings(spark, data_dir), columns)


def approx_median_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean and approximate median salary for each normalized job title."""
    by_title = sketches.approx_median_by(
        build_analyst_view(_read_postings(spark, data_dir)), "job_title", TARGET
    )
    return by_title.withColumnsRenamed(
        {"n_values": "n_salaries", "mean_value": "mean_salary"}
    )


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings").drop("row_no")
