"""Test that the pipeline produces the same mix when Spark recomputes lost shuffle output."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    document,
    generate_text,
)
from tests.rows import write_parquet

SHUFFLE_LOSS_INTERVAL_SECONDS = 0.3


@contextmanager
def simulate_shuffle_loss(spark):
    """Periodically unregister all shuffle output to simulate executor loss.

    Each job is disrupted at most once, because Spark aborts a stage after repeated fetch failures.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        disrupted_job_ids = set()
        while not stop_event.wait(SHUFFLE_LOSS_INTERVAL_SECONDS):
            active_job_ids = spark.sparkContext.statusTracker().getActiveJobsIds()
            if active_job_ids and disrupted_job_ids.isdisjoint(active_job_ids):
                disrupted_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def get_failed_or_retried_stages(spark):
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return {
        stage.stageId
        for stage in stages
        if stage.currentAttemptId or stage.numFailedTasks
    }


def test_pipeline_output_is_unchanged_after_shuffle_loss(spark, tmp_path):
    question = generate_text("question", 30)
    texts = [
        f"{generate_text(i % 20, 80)}\n{generate_text('footer', 12)}{i}"
        for i in range(30)
    ] + [f"{generate_text(40, 60)} {question}"]
    rows = [document(100 + i, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_parquet(
        tmp_path / "benchmark.parquet",
        BENCHMARK_SCHEMA,
        [{"item_id": 1, "text": question}],
    )
    expected = corpus_pipeline.run(spark, str(tmp_path)).collect()
    failed_stages_before = get_failed_or_retried_stages(spark)
    with simulate_shuffle_loss(spark):
        actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert get_failed_or_retried_stages(spark) - failed_stages_before
    assert expected and sorted(actual) == sorted(expected)
