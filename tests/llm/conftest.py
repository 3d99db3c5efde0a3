"""Fixtures for the corpus operators."""

import pytest

from tests.plan_checks import (
    UNSCALABLE_PLAN_PATTERN,
    get_physical_plan,
    assert_scalable_plans,
)
from wagemill.llm import cluster


@pytest.fixture
def sql_functions_only(spark, monkeypatch):
    """Fail if a written, checkpointed or collected plan has a Python UDF, cross join or unpartitioned window."""
    original_write = cluster._written

    def checked_write(df, path):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(cluster, "_written", checked_write)
    with assert_scalable_plans(spark):
        yield
