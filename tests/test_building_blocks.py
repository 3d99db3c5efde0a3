"""Test ranking, lookup joins, quantiles and splits against brute-force results on the large-data code paths."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.plan_checks import get_physical_plan
from tests.rows import make_column_df, make_df
from wagemill.operators.counts import as_double_columns
from wagemill.operators.distributions import Distribution, histograms
from wagemill.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from wagemill.operators.ordering import (
    RangePartitionedTable,
    first_per_key,
    top_per_group,
    top_rows,
    with_rank,
)


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_at_scale")
def test_running_totals_span_partitions_and_keep_null_groups(spark):
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [
        {"g": rng.choice(groups), "i": i, "w": rng.randrange(9)} for i in range(900)
    ]
    df = make_df(spark, {"g": "string", "i": "bigint", "w": "bigint"}, rows)
    result = (
        RangePartitionedTable(df, ["g"], ["i"])
        .running_totals("w")
        .orderBy("i")
        .collect()
    )
    for group in ("hot", "cold", None):
        weights = [row["w"] for row in rows if row["g"] == group]
        actual = [(row.w_upto, row.w_total) for row in result if row.g == group]
        assert actual == [
            (running_total, sum(weights)) for running_total in accumulate(weights)
        ]


@pytest.mark.usefixtures("as_at_scale")
def test_global_rank_is_distributed_across_partitions(spark):
    ranked_df = with_rank(spark.range(5000), [desc("id")])
    assert ranked_df.filter(col("rank_no") != 5000 - col("id")).isEmpty()
    assert largest_partition_share(ranked_df) < 0.5


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    actual = {(row.g, row.rank_no): row.id for row in top_df.collect()}
    assert actual == {(0, 1): 998, (0, 2): 996, (1, 1): 999, (1, 2): 997}
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_top_per_group_with_large_limit_ranks_across_range_partitions(spark):
    top_df = top_per_group(
        spark.range(3000).withColumn("g", lit(1)), ["g"], ["id"], 2500
    )
    assert sorted((row.id + 1, row.rank_no) for row in top_df.collect()) == [
        (rank, rank) for rank in range(1, 2501)
    ]


def test_top_rows_and_first_per_key(spark):
    df = make_column_df(spark, "string", ["b", None, "b", "a", None])
    assert [tuple(row) for row in top_rows(df, ["v", "i"], 2).collect()] == [
        (2, "b", 1),
        (0, "b", 2),
    ]
    assert sorted(row.i for row in first_per_key(df, ["v"], "i").collect()) == [0, 1, 3]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_avoids_skew_and_matches_broadcast_join(
    spark, configure, how
):
    skewed_df = spark.range(4000).withColumn("k", when(col("id") % 10 == 0, col("id")))
    lookup_df = make_df(
        spark,
        {"k": "bigint", "found": "string"},
        [{"k": None, "found": "hot"}, {"k": 20, "found": "rare"}],
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["k"], ["id"], how, nulls_match=True)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert largest_partition_share(salted_df) < 0.25

    configure({BROADCAST_LIMIT_SETTING: "1000"})
    broadcast_df = lookup_join(
        skewed_df, lookup_df, ["k"], ["id"], how, nulls_match=True
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert Counter(salted_df.collect()) == Counter(broadcast_df.collect())
    assert (
        salted_df.count()
        == {"left": 4000, "inner": 3601, "left_semi": 3601, "left_anti": 399}[how]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_distributions_match_pandas(spark):
    rng = np.random.default_rng(2)
    values = pd.Series([*rng.lognormal(size=700) + 1e6, *[1e6 + 1] * 400])
    df = make_column_df(spark, "double", [*values, None, math.nan, math.inf])
    stats = (
        Distribution.of(df, as_double_columns(["v"]))
        .describe({"low": 0.0, "p37": 0.37, "p99": 0.99})
        .first()
    )
    assert (stats.n_rows, stats.n_missing, stats.n_infinite) == (1103, 2, 1)
    assert (stats.n_values, stats.n_distinct) == (1100, 701)
    assert [stats.low, stats.p37, stats.p99] == pytest.approx(
        list(values.quantile([0, 0.37, 0.99])), rel=1e-14
    )
    expected = [values.mean(), values.std(), values.skew(), values.kurt()]
    assert [
        stats.mean_value,
        stats.std_value,
        stats.skew,
        stats.excess_kurtosis,
    ] == pytest.approx(expected, rel=1e-7)


def test_constant_and_empty_columns_have_exact_statistics(spark):
    constant = (
        Distribution.of(
            make_column_df(spark, "double", [0.1] * 7), as_double_columns(["v"])
        )
        .describe()
        .first()
    )
    assert (constant.mean_value, constant.std_value, constant.skew, constant.q1) == (
        0.1,
        0.0,
        0.0,
        0.1,
    )
    empty = (
        Distribution.of(make_column_df(spark, "double", []), as_double_columns(["v"]))
        .describe()
        .first()
    )
    assert (empty.n_rows, empty.n_distinct, empty.mean_value, empty.q2) == (
        0,
        0,
        None,
        None,
    )


@pytest.mark.parametrize(
    "values", [[float(value) for value in range(31)], [7.0, 7.0], [0.0, 1.0, 1000.0]]
)
def test_histograms_match_numpy(spark, values):
    counts_df = Distribution.of(
        make_column_df(spark, "double", values), as_double_columns(["v"])
    ).finite_counts
    bins = histograms(counts_df, [10]).orderBy("bin_no").collect()
    expected_counts, expected_edges = np.histogram(values, 10)
    assert [row.n for row in bins] == list(expected_counts)
    assert [row.bin_start for row in bins] + [bins[-1].bin_end] == pytest.approx(
        list(expected_edges)
    )
