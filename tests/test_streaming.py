"""Streaming results must match the batch results despite incremental, out-of-order input, restarts and crashes."""

import json
import random
from dataclasses import replace
from pathlib import Path
from statistics import pstdev

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import assert_matches_sql, connect
from tests.rows import (
    REQUEST_BODIES_SCHEMA,
    POSTINGS_SCHEMA,
    REQUESTS_SCHEMA,
    at,
    make_df,
    make_posting,
    make_request_fields,
)
from wagemill.operators.ordering import (
    RANGE_ROWS_SETTING,
    RangePartitionedTable,
    scoped_shuffle_partitions,
)
from wagemill.queries import monitoring_sql
from wagemill.schema import FEATURES
from wagemill.session import materialize
from wagemill.sources import files
from wagemill.sources.logs import read_log
from wagemill.sources.tables import read_table, get_table_path
from wagemill.streaming.monitoring import DriftStream
from wagemill.streaming.postings import CleanPostingsStream


def inject_crash_before_commit(job):
    """Make the job fail after merging a micro-batch but before Spark commits it to the checkpoint."""
    original_merge = job.merge_batch

    def merge_and_crash(batch_df, batch_id):
        original_merge(batch_df, batch_id)
        raise OSError("made-up crash")

    job.merge_batch = merge_and_crash
    return job


def run_incrementally_with_crash(
    job_factory, data_dir, table_name, input_dir, order_by=None
):
    """Stream a table as three files, restarting the job for each and injecting one crash. Return the last job.

    With ``order_by``, the first two files are in order and the third contains late-arriving rows.
    """
    table = pq.read_table(get_table_path(data_dir, table_name))
    table = table.sort_by(order_by) if order_by else table
    rng = random.Random(4)
    midpoint = table.num_rows // 2
    on_time_file_ids = [
        int(i >= midpoint) if order_by else rng.randrange(2)
        for i in range(table.num_rows)
    ]
    file_ids = [2 if rng.random() < 0.2 else file_id for file_id in on_time_file_ids]
    input_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            table.filter([file_id == file_index for file_id in file_ids]),
            input_dir / f"{file_index}.parquet",
        )
        if file_index == 1:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                inject_crash_before_commit(job_factory()).catch_up(str(input_dir))
        job = job_factory().catch_up(str(input_dir))
    return job


def test_window_drift_ranking_uses_bounded_partitions(
    spark, sample_dir, configure, monkeypatch, tmp_path
):
    configure({RANGE_ROWS_SETTING: 3000})
    original_running_totals = RangePartitionedTable.running_totals
    partition_sizes = []

    def running_totals_spy(*args, **kwargs):
        ranked_df = original_running_totals(*args, **kwargs)
        if "within_each" in kwargs:
            partition_sizes.extend(
                n
                for _partition_id, n in ranked_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
        return ranked_df

    monkeypatch.setattr(RangePartitionedTable, "running_totals", running_totals_spy)
    job = DriftStream(
        spark, str(tmp_path / "job"), read_table(spark, sample_dir, "train_matrix")
    )
    job.catch_up(get_table_path(sample_dir, "prediction_log"))
    assert max(partition_sizes) < 6000 < sum(partition_sizes)
    assert_matches_sql(
        job.window_drift(), connect(sample_dir), monitoring_sql.WINDOW_DRIFT
    )


def test_window_drift_partitions_stay_bounded_at_high_cardinality(
    spark, configure, monkeypatch, tmp_path
):
    features_df = spark.range(4000).select(
        "id", *[lit(0.0).alias(name) for name in FEATURES]
    )
    baseline_df = features_df.withColumn("salary_usd", 2 * col("id"))
    log_columns = {
        "entry_no": col("id"),
        "predicted_salary": 2.0 * col("id") + 1000,
        "logged_at": lit("2025-03-01"),
    }
    features_df.withColumns(log_columns).write.parquet(str(tmp_path / "log"))
    configure({RANGE_ROWS_SETTING: 1000})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    partition_sizes = []

    def record_partition_sizes(func):
        def wrapper(*args, **kwargs):
            result_df = func(*args, **kwargs)
            partition_sizes.extend(
                n
                for _partition_id, n in result_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            return result_df

        return wrapper

    monkeypatch.setattr(
        RangePartitionedTable,
        "running_totals",
        record_partition_sizes(RangePartitionedTable.running_totals),
    )
    monkeypatch.setattr(
        "wagemill.streaming.monitoring.materialize", record_partition_sizes(materialize)
    )
    job = DriftStream(spark, str(tmp_path / "job"), baseline_df, days=2).catch_up(
        str(tmp_path / "log")
    )
    assert max(partition_sizes) < 2000
    scores = (
        job.window_drift()
        .filter("column_name = 'salary_usd'")
        .select("n_cur", "score")
        .collect()
    )
    assert [tuple(row) for row in scores] == [
        (4000, pytest.approx(1000 / pstdev(range(0, 8000, 2))))
    ] * 2


def test_shuffle_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), scoped_shuffle_partitions(spark, 10**9):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"
        raise OSError("storage is unreachable")
    assert spark.conf.getAll == original_conf


def test_late_posting_reads_one_bucket_per_index_run_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    job = CleanPostingsStream(spark, str(tmp_path / "job"), rows_per_bucket=8)
    for batch_id in range(6):
        batch_df = make_df(
            spark, POSTINGS_SCHEMA, [make_posting(20 * batch_id + i) for i in range(20)]
        )
        if batch_id == 4:
            with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
                patched.setattr(files, "write_json", lambda *_: 1 / 0)
                job.merge_batch(batch_df, batch_id)
        job.merge_batch(batch_df, batch_id)
    late_df = make_df(spark, POSTINGS_SCHEMA, [make_posting(-1, job_id="J33")])
    candidates_df = job.index.near(late_df, 6)
    assert len(candidates_df.inputFiles()) == 2 and candidates_df.count() < 24
    job.merge_batch(
        late_df.unionByName(
            make_df(spark, POSTINGS_SCHEMA, [make_posting(500, job_id="J90")])
        ),
        6,
    )
    assert sorted(row.row_no for row in job.postings().collect()) == [
        -1,
        *range(33),
        *range(34, 120),
    ]
