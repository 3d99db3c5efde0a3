"""Small test cases with hand-computed results, for queries that are otherwise only checked against reference SQL."""

import math

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    LINES_SCHEMA,
    POSTINGS_SCHEMA,
    at,
    make_delivery_lines,
    make_posting,
    write_parquet,
)
from wagemill.queries import dashboard, ingestion, market

RUNS_SCHEMA = {
    "run_id": "string",
    "experiment": "string",
    "status": "string",
    "start_time": "timestamp_ntz",
    "metrics": "array<struct<name: string, value: double>>",
    "artifacts": "array<string>",
    "input_features": "array<string>",
}
PREDICTIONS_SCHEMA = {
    "search_id": "bigint",
    "trial_no": "int",
    "fold_no": "int",
    "actual": "double",
    "predicted": "double",
}
GAUGES_SCHEMA = {
    "monitor_id": "bigint",
    "run_timestamp": "timestamp_ntz",
    "data_quality_score": "double",
    "prediction_drift_score": "double",
    "n_drifted_features": "bigint",
}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that writes rows (dicts or tuples) to a table, runs a query on it and collects the result."""

    def run_query(query, table_name, schema, rows):
        records = [
            row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
            for row in rows
        ]
        write_parquet(tmp_path / f"{table_name}.parquet", schema, records)
        return query(spark, str(tmp_path)).collect()

    return run_query


def make_run(
    run_id,
    rmse_values=(),
    seconds=0,
    experiment="salary_training",
    status="FINISHED",
    **array_fields,
):
    metrics = [{"name": "test_rmse", "value": rmse} for rmse in rmse_values]
    return dict(
        run_id=run_id,
        experiment=experiment,
        status=status,
        start_time=at(seconds),
        metrics=metrics,
        **array_fields,
    )


def test_metric_bands_use_latest_valid_value_and_inclusive_lower_bounds(answer):
    week_seconds = 7 * 86_400
    runs = [
        (1, at(-1), 0.1, 0.9, 9),
        (2, at(0), 0.2, 0.5, None),
        (3, at(week_seconds), 0.95, math.nan, None),
    ]
    runs.append((4, at(week_seconds), 0.7, None, None))
    assert sorted(
        answer(dashboard.metric_bands, "monitor_runs", GAUGES_SCHEMA, runs)
    ) == [
        ("data_quality_score", 4, at(week_seconds), 0.7, "yellow"),
        ("prediction_drift_score", 2, at(0), 0.5, "red"),
    ]


def test_single_missing_or_non_numeric_value_changes_inferred_type(answer):
    lines = [
        "Whole,Gap,Flag,Word,Blank,Long",
        f"1,1,TRUE,1,,{'9' * 19}",
        "-2,,false,two,,1",
        "far,too,many,f,i,e,lds",
    ]
    result = sorted(
        answer(
            ingestion.csv_infer_types,
            "posting_lines",
            LINES_SCHEMA,
            make_delivery_lines({"a.csv": lines}),
        )
    )
    assert [row[1:] for row in result] == [
        (1, "whole", 2, "BIGINT"),
        (2, "gap", 1, "DOUBLE"),
        (3, "flag", 2, "BOOLEAN"),
        (4, "word", 2, "VARCHAR(1024)"),
        (5, "blank", 0, "DOUBLE"),
        (6, "long", 2, "DOUBLE"),
    ]


def make_postings_with_salaries(*salaries):
    return [make_posting(i, salary_usd=salary) for i, salary in enumerate(salaries)]


def test_density_of_two_salaries_averages_two_gaussian_kernels(answer):
    curve = sorted(
        answer(
            market.salary_density,
            "postings",
            POSTINGS_SCHEMA,
            make_postings_with_salaries(0, 2698, None),
        )
    )
    # The interquartile range is 1349, so the scale estimate is 1000.
    bandwidth = 1059 * 2**-0.2
    endpoint_density = (
        (math.exp(-2) + math.exp(-((2 + 2698 / bandwidth) ** 2) / 2))
        / 2
        / math.sqrt(2 * math.pi)
        / bandwidth
    )
    assert len(curve) == 200
    assert curve[0] == pytest.approx((0, -2 * bandwidth, bandwidth, endpoint_density))
    assert curve[-1] == pytest.approx(
        (199, 2698 + 2 * bandwidth, bandwidth, endpoint_density)
    )


def test_high_outlier_is_within_bounds_on_log_scale(answer):
    # salary + 1 is 2 ** (0, 2, 3, 4, 6), so the quartiles are 3 and 15, or 2 and 4 on the log2 scale.
    result = answer(
        market.salary_outliers,
        "postings",
        POSTINGS_SCHEMA,
        make_postings_with_salaries(0, 3, 7, 15, 63, *[None] * 5),
    )
    assert_same_rows(
        result,
        [
            ("salary_usd", -15.0, 33.0, -15.0, 33.0, 1, 10.0, None, None),
            (
                "log_salary",
                -math.log(2),
                7 * math.log(2),
                -0.5,
                127.0,
                0,
                0.0,
                1,
                100.0,
            ),
        ],
    )
