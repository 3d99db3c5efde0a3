"""Tests for drift detection on worked examples, log storage, the monitor job and the dashboard's time range."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.comparison import connect
from tests.rows import PREDICTION_LOG_SCHEMA, at, make_df, write_parquet
from wagemill.operators import dashboard, window_drift
from wagemill.operators.monitoring import get_current_window
from wagemill.operators.ordering import RangePartitionedTable
from wagemill.operators.window_drift import Baseline
from wagemill.sources import files, logs
from wagemill.sources.drift_log import DriftLog
from wagemill.sources.tables import read_table


def test_current_window_includes_row_exactly_seven_days_old(spark):
    timestamps = [
        "2025-03-12T10:00:00",
        "2025-03-05 10:00:00",
        "2025-03-05T09:59:59.999999",
        "2025-03-32",
        None,
    ]
    log_df = make_df(
        spark,
        PREDICTION_LOG_SCHEMA,
        [{"entry_no": i, "logged_at": ts} for i, ts in enumerate(timestamps)],
    )
    window = get_current_window(log_df)
    assert (
        sorted(row.entry_no for row in window.rows.collect()),
        window.n_unreadable,
    ) == ([0, 1], 2)
    assert get_current_window(log_df.drop("logged_at")).rows.count() == 5
    with pytest.raises(ValueError, match="days_open"):
        get_current_window(log_df.drop("days_open"))


def test_read_named_logs_unions_by_name_and_ignores_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a log")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            logs.read_named_logs(spark, str(path))
        assert tuple(logs.get_log_status(spark, str(path)).first()) == (0, 0, 0, None)

    write_parquet(
        tmp_path / "old.parquet", {"a": "double", "b": "double"}, [{"a": 1, "b": 2}]
    )
    write_parquet(
        tmp_path / "new.parquet" / "part-0.parquet",
        {"c": "double", "a": "double"},
        [{"a": 3, "c": 4}],
    )
    merged_df = logs.read_named_logs(spark, str(tmp_path)).select(
        "log_name", "a", "b", "c"
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        ("new", 3, None, 4),
        ("old", 1, 2, None),
    ]


def test_append_evolves_schema_without_rewriting_existing_files(spark, tmp_path):
    path = str(tmp_path / "log")
    df = make_df(
        spark, {"a": "bigint", "b": "double", "c": "double"}, [{"a": 1, "b": 2, "c": 3}]
    )
    assert logs.append_to_log(
        df, path, {"a": "double", "b": "double"}
    ) == logs.LayoutChange([], [])
    existing_files = {file: file.read_bytes() for file in Path(path).rglob("*.parquet")}

    schema_change = logs.append_to_log(
        df, path, {"c": "double", "a": "double", "d": "string"}
    )
    assert schema_change == logs.LayoutChange(dropped=["b"], added=["c", "d"])
    assert set(map(tuple, logs.read_log(spark, path).collect())) == {
        (None, 1, None),
        (3, 1, None),
    }
    assert all(file.read_bytes() == content for file, content in existing_files.items())
    with pytest.raises(ValueError, match="other types"):
        logs.append_to_log(df, path, {"a": "string"})


def test_dropped_column_is_hidden_from_all_readers_and_null_in_old_rows_when_re_added(
    spark, tmp_path
):
    path = tmp_path / "log.parquet"
    schema = {"a": "bigint", "b": "double"}
    write_parquet(path / "old.parquet", schema, [{"a": 1, "b": 1}])

    def append_and_read(value, target_schema):
        logs.append_to_log(
            make_df(spark, schema, [{"a": value, "b": value}]), str(path), target_schema
        )
        by_path = logs.read_log(spark, str(path))
        by_name = logs.read_named_logs(spark, str(tmp_path)).drop("log_name")
        assert sorted(by_path.collect()) == sorted(by_name.collect())
        return sorted(by_path.collect())

    assert append_and_read(2, schema) == [(1, 1), (2, 2)]
    assert append_and_read(3, {"a": "bigint"}) == [(1,), (2,), (3,)]
    assert append_and_read(4, schema) == [(1, None), (2, None), (3, None), (4, 4)]


def test_drift_log_recovers_from_partial_write_and_prunes_old_partitions(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        "2025-01-01",
        "2025-03-03T23:00:00",
        "2025-03-10",
        "2025-06-01",
        "never",
    ]
    entries_df = make_df(
        spark,
        PREDICTION_LOG_SCHEMA,
        [{"entry_no": i, "logged_at": ts} for i, ts in enumerate(timestamps)],
    )
    log = DriftLog(spark, str(tmp_path / "log"))
    original_move = files.move
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(files, "move", lambda *args: original_move(*args) or 1 / 0)
        log.append(entries_df, "first")
    log.append(entries_df, "first")
    log.append(
        entries_df.limit(0),
        "second",
        entries_df.filter("entry_no = 3").withColumn("logged_in", lit("first")),
    )
    assert sorted(row.entry_no for row in logs.read_log(spark, log.path).collect()) == [
        0,
        1,
        2,
        4,
    ]
    assert sorted(row.entry_no for row in log.recent(7).collect()) == [1, 2, 4]
    assert not any("2025-01-01" in name for name in log.recent(7).inputFiles())


def test_baseline_rows_processed_do_not_grow_with_window_count(spark, monkeypatch):
    baseline = Baseline(spark.range(5000).toDF("v"), ["v"])
    original_running_totals = RangePartitionedTable.running_totals
    row_counts = []

    def running_totals_spy(*args, **kwargs):
        totals_df = original_running_totals(*args, **kwargs)
        row_counts[-1] += totals_df.count()
        return totals_df

    monkeypatch.setattr(RangePartitionedTable, "running_totals", running_totals_spy)
    for n_windows in (28, 365):
        row_counts.append(0)
        days = [date(2025, 1, 1) + timedelta(days=i) for i in range(n_windows)]
        counts_df = spark.range(n_windows).selectExpr(
            "'v' AS column_name",
            "double(id) AS value",
            "1L AS n",
            "array(DATE'2025-01-01' + int(id)) AS windows",
        )
        assert baseline.drift_by_window(counts_df, days).count() == n_windows
    assert row_counts == [5000 + 2 * 28, 5000 + 2 * 365]
