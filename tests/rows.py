"""Factories for valid test rows and helpers for building tables from them. All values are synthetic."""

import csv
import io
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from wagemill.schema import (
    FEATURES,
    LOG_TYPES,
    POSTING_COLUMNS,
    POSTING_TYPES,
    REQUEST_ID_TYPES,
    REQUEST_TYPES,
    to_ddl,
)

START_TIME = datetime(2025, 3, 8, 22)

POSTINGS_SCHEMA = {"row_no": "bigint", **POSTING_TYPES}
LINES_SCHEMA = {"line_no": "bigint", "file_name": "string", "line_text": "string"}
REQUESTS_SCHEMA = {**REQUEST_ID_TYPES, **REQUEST_TYPES}
REQUEST_BODIES_SCHEMA = {**REQUEST_ID_TYPES, "body": "string"}
CACHE_CLEARS_SCHEMA = {"clear_id": "bigint", "cleared_at": "timestamp_ntz"}
MATRIX_SCHEMA = {
    "row_id": "bigint",
    **dict.fromkeys(FEATURES, "double"),
    "salary_usd": "bigint",
}
PREDICTION_LOG_SCHEMA = {"entry_no": "bigint", **LOG_TYPES}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name: string, value: double>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.float64()})
    ),
}

_DEFAULT_JOB_FIELDS = {
    "job_title": "Data Engineer",
    "salary_currency": "USD",
    "experience_level": "MI",
    "employment_type": "FT",
    "company_location": "Northland",
    "company_size": "M",
    "employee_residence": "Northland",
    "remote_ratio": 100,
    "education_required": "Master",
    "years_experience": 5,
    "industry": "Shipping",
    "benefits_score": 8.5,
}


def make_posting(row_no, **overrides):
    return {
        **_DEFAULT_JOB_FIELDS,
        "row_no": row_no,
        "job_id": f"J{row_no}",
        "salary_usd": 90_000,
        "required_skills": "Python, SQL",
        "posting_date": "2024-02-01",
        "application_deadline": "2024-03-02",
        "job_description_length": 1200,
        "company_name": "Example Works",
        **overrides,
    }


def make_request_fields(**overrides):
    return {
        **_DEFAULT_JOB_FIELDS,
        "required_skills": ["Python", "Spark", "SQL"],
        "days_open": 30,
        **overrides,
    }


def make_request(request_id, seconds=0, **overrides):
    return {
        "request_id": request_id,
        "request_ts": at(seconds),
        **make_request_fields(**overrides),
    }


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def to_csv_lines(postings, columns=POSTING_COLUMNS):
    """Serialize postings to CSV lines: a header followed by one line per posting."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(postings)
    return buffer.getvalue().split("\n")[:-1]


def make_delivery_lines(lines_by_file):
    """Build ``LINES_SCHEMA`` rows from a mapping of file names to their lines."""
    lines = [
        (name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    return [
        {"line_no": i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines, start=1)
    ]


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in schema.items()}),
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_column_df(spark, data_type, values):
    """Create a DataFrame with the values in column ``v`` and their indices in column ``i``."""
    return make_df(
        spark,
        {"i": "bigint", "v": data_type},
        [{"i": i, "v": value} for i, value in enumerate(values)],
    )


def evaluate_expression(spark, data_type, values, column_fn):
    """Apply a single-column function to the values and return the results in input order."""
    df = make_column_df(spark, data_type, values)
    return [
        result
        for _, result in sorted(
            df.select("i", column_fn(df.v)).collect(), key=lambda row: row[0]
        )
    ]


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
