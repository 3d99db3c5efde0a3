"""Tests for fitted transforms and the preprocessing job."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from tests.comparison import connect
from tests.rows import make_posting
from wagemill.operators import features
from wagemill.queries import preparation
from wagemill.sources.tables import read_table


def collect_transformed(model, df):
    return [row[1] for row in model.transform(df).orderBy("i").collect()]


def test_one_hot_cardinality_limit_applies_only_to_wide_format(spark):
    ids_df = spark.range(1200)
    indicators_df = features.one_hot_long(ids_df, "id", {"id": "is"})
    assert indicators_df.count() == 1200 * 1199
    assert sorted(indicators_df.filter("is_set").collect()) == [
        (i, f"is_{i}", True) for i in range(1, 1200)
    ]
    assert features.one_hot(ids_df.limit(3), {"id": "is"}, max_values=3).columns == [
        "is_1",
        "is_2",
    ]
    with pytest.raises(ValueError, match="more than 1000"):
        features.one_hot(ids_df, {"id": "is"})


def test_train_test_and_kfold_splits_assign_every_row(spark, sample_dir):
    n_postings, n_rows = (
        read_table(spark, sample_dir, name).count()
        for name in ("postings", "train_matrix")
    )
    split_sizes = Counter(
        dict(preparation.train_test_split(spark, sample_dir).collect()).values()
    )
    assert (split_sizes["test"], split_sizes.total()) == (
        math.ceil(n_postings / 5),
        n_postings,
    )
    fold_sizes = Counter(
        dict(preparation.kfold_assign(spark, sample_dir).collect()).values()
    )
    assert fold_sizes == Counter(position % 5 for position in range(n_rows))
