"""Helpers for capturing and asserting on Spark physical plans."""

import contextlib
import re
from unittest import mock

# Matches Cartesian and nested-loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin"
    r"|EvalPython|InPandas|InArrow"
    r"|windowspecdefinition\((specified|\w+#\w+ (ASC|DESC))"
)
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def assert_scalable_plans(spark):
    """Fail if any plan checkpointed or collected inside the block contains an unscalable operator."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = get_physical_plan(df)
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return action(df, *args, **kwargs)

        return wrapper

    patched_actions = {
        name: with_plan_check(getattr(df_class, name))
        for name in ("checkpoint", "collect")
    }
    with mock.patch.multiple(df_class, **patched_actions):
        yield


@contextlib.contextmanager
def assert_compilable_plans(spark):
    """Assert that the block checkpoints at least one plan and that their generated methods fit the JIT size limit."""
    method_sizes, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_measure(df, *args, **kwargs):
        # With AQE, generated code is only available after the plan has executed.
        result = original_checkpoint(df, *args, **kwargs)
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        method_sizes.extend(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))
        )
        return result

    with mock.patch.object(df_class, "checkpoint", checkpoint_and_measure):
        yield
    assert 0 < max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


@contextlib.contextmanager
def capture_plans(spark):
    """Yield a list that records the physical plan of every checkpoint, collect, count and write inside the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    patched_actions = {
        name: with_plan_capture(getattr(df_class, name))
        for name in ("checkpoint", "collect", "count")
    }
    max_length_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(max_length_key, 1000)
    try:
        with mock.patch.multiple(
            df_class,
            write=property(with_plan_capture(df_class.write.fget)),
            **patched_actions,
        ):
            yield plans
    finally:
        spark.conf.unset(max_length_key)


def count_scans(plans, path_suffix: str) -> int:
    """Count how many times the plans scan a file or directory whose path ends with ``path_suffix``."""
    return sum(plan.count(f"{path_suffix}]") for plan in plans)
