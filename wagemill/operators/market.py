"""Job market reports on posting volume and salaries.

Every report takes raw postings and includes duplicates and out-of-range salaries. Filter or clean the
postings first to exclude them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    try_divide,
    when,
)

from wagemill.functions.jobs import parse_skill_names
from wagemill.functions.numbers import to_indicator, percent
from wagemill.operators.counts import (
    aggregate_cells,
    as_double_columns,
    as_string_columns,
    count_values,
)
from wagemill.operators.distributions import Distribution
from wagemill.operators.features import build_analyst_view
from wagemill.operators.ordering import RangePartitionedTable, top_per_group, with_rank
from wagemill.schema import TARGET


def value_frequencies(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return ``n_postings``, ``share_percent`` and ``rank_no`` for every ``value_text`` of each column.

    Values are ranked by descending count, then by code point. Nulls form one unranked row, excluded from shares.
    """
    is_not_null = col("value").isNotNull()
    counts = count_values(df, columns).withColumns(
        {
            "ranked": to_indicator(is_not_null),
            "filled": to_indicator(is_not_null) * col("n"),
        }
    )
    partitioned_counts = RangePartitionedTable(
        counts, ["column_name"], [desc("n"), asc("value")]
    )
    return partitioned_counts.running_totals("ranked", "filled").select(
        "column_name",
        col("value").alias("value_text"),
        col("n").alias("n_postings"),
        when(is_not_null, percent(col("n"), col("filled_total"))).alias(
            "share_percent"
        ),
        when(is_not_null, col("ranked_upto")).alias("rank_no"),
    )


def market_overview(postings: DataFrame, n_top: int = 10) -> DataFrame:
    """Return the most frequent titles and locations, and the full distribution of experience level and remote ratio."""
    high_cardinality_cols = ["job_title", "company_location"]
    low_cardinality_cols = ["experience_level", "remote_ratio"]
    frequencies = value_frequencies(
        postings, as_string_columns(high_cardinality_cols + low_cardinality_cols)
    ).dropna(subset=["value_text"])
    return frequencies.filter(
        col("column_name").isin(low_cardinality_cols) | (col("rank_no") <= n_top)
    )


def salary_by_location(postings: DataFrame) -> DataFrame:
    """Rank all company locations by mean salary."""
    # A decimal sum doesn't depend on the order of addition, so the sort order is deterministic across task retries.
    exact_sum = F.sum(col(TARGET).cast("decimal(25, 2)")).cast("double")
    location_stats = (
        postings.dropna(subset=["company_location"])
        .groupBy("company_location")
        .agg(
            count("*").alias("n_postings"),
            try_divide(exact_sum, count(TARGET)).alias("mean_salary"),
        )
    )
    return with_rank(
        location_stats, [desc_nulls_last("mean_salary"), asc("company_location")]
    )


def salary_by_experience(postings: DataFrame) -> DataFrame:
    """Return the salary count, mean and exact median for each experience level."""
    labelled_df = build_analyst_view(postings).dropna(subset=["experience_label"])
    counts = count_values(
        labelled_df, as_double_columns([TARGET]), by=["experience_label"]
    )
    summary = Distribution(counts, by=["experience_label"]).describe(
        {"median_salary": 0.5}
    )
    return summary.select(
        "experience_label",
        col("n_values").alias("n_salaries"),
        col("mean_value").alias("mean_salary"),
        "median_salary",
    )


def salary_by_employment(postings: DataFrame) -> DataFrame:
    """Return the salary count and mean for each employment type."""
    return (
        build_analyst_view(postings)
        .dropna(subset=["employment_label"])
        .groupBy("employment_label")
        .agg(count(TARGET).alias("n_salaries"), avg(TARGET).alias("mean_salary"))
    )


def salary_by_same_country(postings: DataFrame) -> DataFrame:
    """Return the mean salary by whether employee and company share a country. Unknown counts as different."""
    label = when(col("same_country") == 1, "Same Country").otherwise(
        "Different Country"
    )
    return (
        build_analyst_view(postings)
        .groupBy(label.alias("country_label"))
        .agg(count("*").alias("n_postings"), avg(TARGET).alias("mean_salary"))
    )


def skills_vs_salary(postings: DataFrame) -> DataFrame:
    """Return salary statistics by experience level and number of required skills."""
    group_keys = ["experience_label", "num_skills"]
    return (
        build_analyst_view(postings)
        .dropna(subset=["experience_label", "required_skills", TARGET])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_postings"),
            avg(TARGET).alias("mean_salary"),
            F.min(TARGET).alias("min_salary"),
            F.max(TARGET).alias("max_salary"),
        )
    )


def top_paying_groups(
    postings: DataFrame,
    columns: Sequence[str] = ("company_location", "industry", "job_title"),
    n_top: int = 10,
) -> DataFrame:
    """Return the top ``n_top`` values of each column by mean salary. Job titles are normalized before grouping."""
    with_salary_df = build_analyst_view(postings).dropna(subset=[TARGET])
    salary_aggs = {"n_salaries": count("*"), "mean_salary": avg(TARGET)}
    group_stats = aggregate_cells(
        with_salary_df, as_string_columns(columns), ["value"], salary_aggs
    ).dropna(subset=["value"])
    top_groups = top_per_group(
        group_stats, ["column_name"], [desc("mean_salary"), asc("value")], n_top
    )
    return top_groups.select(
        "column_name", "rank_no", col("value").alias("value_text"), *salary_aggs
    )


def skill_demand(postings: DataFrame) -> DataFrame:
    """Return the posting count, share of all postings and mean salary for each required skill."""
    skills_df = postings.select(
        explode(array_distinct(parse_skill_names(col("required_skills")))).alias(
            "skill"
        ),
        TARGET,
    )
    return skills_df.groupBy("skill").agg(
        count("*").alias("n_postings"),
        percent(count("*"), lit(postings.count())).alias("share_percent"),
        avg(TARGET).alias("mean_salary"),
    )
