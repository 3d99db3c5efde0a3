"""Exploratory analysis queries for job postings and salaries."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import market, salary_shape
from wagemill.operators.counts import as_string_columns
from wagemill.operators.features import build_analyst_view, exclude_value
from wagemill.operators.profiling import preview
from wagemill.plans.reports import write_market_overview
from wagemill.plans.workspace import Workspace
from wagemill.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    "job_title",
    "salary_currency",
    "experience_level",
    "employment_type",
    "company_location",
    "remote_ratio",
)


def explore_job(
    spark: SparkSession, data_dir: str, excluded_location: str = "Ythmark"
) -> DataFrame:
    """Build the analyst view with normalized text, code labels and derived metrics, excluding one location."""
    postings = exclude_value(
        read_table(spark, data_dir, "postings"), "company_location", excluded_location
    )
    return build_analyst_view(postings).select(
        "row_no",
        "job_title",
        "employee_residence",
        "same_country",
        "days_open",
        "salary_usd",
        "log_salary",
        "salary_per_year_exp",
        "experience_label",
        "employment_label",
        "remote_type",
        "skills_list",
        "num_skills",
    )


def market_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview report and return the top titles and locations, plus experience and remote work shares."""
    path = Workspace.scratch(spark, "overview").report("first_look")
    return write_market_overview(read_table(spark, data_dir, "postings"), path)


def preview_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five postings, ordered by row number."""
    return preview(read_table(spark, data_dir, "postings"), "row_no")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of the main categorical columns. Job titles are normalized first."""
    postings = build_analyst_view(read_table(spark, data_dir, "postings"))
    return market.value_frequencies(
        postings, as_string_columns(CATEGORICAL_COLUMNS)
    ).drop("share_percent")


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all company locations by mean salary."""
    return market.salary_by_location(read_table(spark, data_dir, "postings"))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median salary for each experience level."""
    return market.salary_by_experience(read_table(spark, data_dir, "postings"))


def salary_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary and non-null salary count for each employment type."""
    return market.salary_by_employment(read_table(spark, data_dir, "postings"))


def salary_by_same_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary, grouped by whether the employee and company are in the same country."""
    return market.salary_by_same_country(read_table(spark, data_dir, "postings"))


def skills_vs_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by experience level and number of required skills."""
    return market.skills_vs_salary(read_table(spark, data_dir, "postings"))


def top_paying_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations, industries and job titles by mean salary."""
    return market.top_paying_groups(read_table(spark, data_dir, "postings"))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, share of postings and mean salary for each required skill."""
    return market.skill_demand(read_table(spark, data_dir, "postings"))


def salary_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of salary and log salary with 10, 30 and 50 equal-width bins."""
    return salary_shape.salary_histograms(read_table(spark, data_dir, "postings"))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salary outliers on the raw and log scales."""
    return salary_shape.salary_outliers(read_table(spark, data_dir, "postings"))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for salary and log salary."""
    return salary_shape.salary_box_stats(read_table(spark, data_dir, "postings"))


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of salaries for a violin plot."""
    return salary_shape.salary_density(read_table(spark, data_dir, "postings"))
