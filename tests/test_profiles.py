"""Tests for sketch estimates against exact results, and for the full data profile."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, substring, when

from tests.comparison import connect
from tests.plan_checks import get_physical_plan
from wagemill.operators import sketches
from wagemill.queries import market
from wagemill.sources.tables import read_table


def get_non_null_values(spark, data_dir):
    postings = read_table(spark, data_dir, "postings").toArrow().to_pydict()
    return {
        name: [value for value in values if pd.notna(value)]
        for name, values in postings.items()
    }


def test_approx_distinct_is_invariant_to_duplicates_and_partitioning(spark):
    unique_df = spark.range(200_000).withColumn("nothing", lit(None).cast("string"))
    duplicated_df = unique_df.unionByName(unique_df).repartition(5)
    first, second = (
        dict(sketches.approx_distinct_counts(df).drop("n_values").collect())
        for df in (unique_df, duplicated_df)
    )
    assert first == second == {"id": pytest.approx(200_000, rel=0.03), "nothing": 0}


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 100, "just in")
        .when(bucket < 189, "just out")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(600_000).select(when(col("id") < 400_000, value).alias("v"))
    [actual] = sketches.approx_frequent_values(df, ["v"]).collect()
    assert tuple(actual) == ("v", "just in", 400_000, pytest.approx(4000, abs=400))


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(market.salary_by_employment(spark, sample_dir))
    assert "ReadSchema: struct<salary_usd:bigint,employment_type:string>" in plan


def test_sketches_preserve_input_partitions_and_stay_within_error_bounds_under_skew(
    spark,
):
    large_df = spark.range(0, 90_000, 1, 3)
    small_df = spark.range(90_000, 100_000, 1, 20)
    df = large_df.union(small_df).withColumn(
        "digit", substring(col("id").cast("string"), -1, 1)
    )
    estimates = [
        sketches.approx_quartile_fences(df, ["id"]),
        sketches.approx_distinct_counts(df),
        sketches.approx_frequent_values(df, ["digit"]),
    ]
    assert not any("Coalesce" in get_physical_plan(estimate) for estimate in estimates)
    [quartiles], distinct_counts, frequent_values = (
        sorted(estimate.collect()) for estimate in estimates
    )
    assert quartiles[1:5] == pytest.approx((100_000, 25_000, 50_000, 75_000), abs=100)
    assert [row.approx_distinct for row in distinct_counts] == pytest.approx(
        [10, 100_000], rel=0.03
    )
    assert [row.approx_count for row in frequent_values] == [10_000] * 10
