"""Test that journal compaction reduces the file count and preserves all rows, even after a crash."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import REQUESTS_SCHEMA
from wagemill.session import create_small_df
from wagemill.sources import files
from wagemill.sources.daily import CompactedJournal

BUSY_DAY = date(2025, 3, 4)
QUIET_DAY = date(2025, 3, 3)


@pytest.fixture
def journal(spark, tmp_path):
    return CompactedJournal(
        spark, str(tmp_path / "journal"), {"value": "bigint"}, fan_in=3
    )


def write_test_batch(journal, batch_no, *days):
    rows = [(10 * batch_no, day) for day in days]
    journal.put_batch(
        create_small_df(journal.spark, rows, "value bigint, day date"), batch_no
    )
    return [(*row, batch_no) for row in rows]


def test_compaction_reduces_files_read_per_day(spark, journal):
    busy_rows = [
        row
        for batch_no in [*range(5), *range(6, 14)]
        for row in write_test_batch(journal, batch_no, BUSY_DAY)
    ]
    late_rows = write_test_batch(journal, 14, QUIET_DAY)
    # The 13 batches are read as a compacted run of 9, a compacted run of 3 and the latest batch.
    assert len(journal.read([BUSY_DAY]).inputFiles()) == 3
    assert_same_rows(journal.read([BUSY_DAY]).collect(), busy_rows)
    assert_same_rows(journal.read([QUIET_DAY]).collect(), late_rows)
    assert_same_rows(journal.read().collect(), busy_rows + late_rows)
    assert_same_rows(spark.read.parquet(journal.path).collect(), busy_rows + late_rows)


def test_interrupted_compaction_is_ignored_and_rebuilt_on_retry(journal, monkeypatch):
    rows = [
        row
        for batch_no in range(3)
        for row in write_test_batch(journal, batch_no, BUSY_DAY)
    ]
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(files, "write_json", lambda *_: 1 / 0)
        write_test_batch(journal, 3, BUSY_DAY)
    assert len(journal.read().inputFiles()) == journal.read().count() == 4
    for _ in range(2):
        retried_rows = write_test_batch(journal, 3, BUSY_DAY)
        assert len(journal.read().inputFiles()) == 2
        assert_same_rows(journal.read().collect(), rows + retried_rows)
