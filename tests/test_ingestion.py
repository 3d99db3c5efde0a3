"""Tests for CSV deliveries, validation, staging and the ingest job. The malformed files are synthetic."""

import csv
import io
import math
import random
import re
import uuid
from dataclasses import replace
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparison import assert_same_rows
from tests.plan_checks import assert_scalable_plans
from tests.rows import (
    LINES_SCHEMA,
    POSTINGS_SCHEMA,
    make_column_df,
    to_csv_lines,
    make_delivery_lines,
    make_df,
    make_posting,
)
from wagemill.operators import cleaning
from wagemill.schema import POSTING_COLUMNS
from wagemill.sources.quoted_lines import join_quoted_lines
from wagemill.sources.tables import JdbcTable, read_table


def make_valid_csv_lines(n_rows=100, columns=POSTING_COLUMNS, **first_row_overrides):
    return to_csv_lines(
        [make_posting(0, **first_row_overrides), *map(make_posting, range(1, n_rows))],
        columns,
    )


def validate_in_python(lines):
    """Validate a file's non-empty lines in plain Python and return its status and number of failed checks."""
    # Append a sentinel line to detect unclosed quotes, which consume the following line.
    parsed = [list(csv.reader([line, "next"])) for line in lines]
    header = parsed[0][0] if parsed and len(parsed[0]) == 2 else []
    if len(lines) < 2 or any(
        len(records) != 2 or len(records[0]) > len(header) for records in parsed[1:]
    ):
        return "unreadable", None
    columns = [name.strip().lower().replace(" ", "_") for name in header]
    if set(columns) != set(POSTING_COLUMNS):
        return "bad_schema", None
    padded_rows = [records[0] + [""] * len(columns) for records in parsed[1:]]
    values = {
        name: [record[columns.index(name)] for record in padded_rows]
        for name in columns
    }

    def parse_numbers(name):
        return [
            float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else math.nan
            for text in values[name]
            if text
        ]

    required_columns = (
        "job_id",
        "job_title",
        "salary_usd",
        "experience_level",
        "employment_type",
        "company_location",
    )
    allowed_codes = {
        "experience_level": "EN MI SE EX",
        "employment_type": "FT PT CT FL",
        "company_size": "S M L",
    }
    valid_ranges = {
        "salary_usd": (5000, 1_000_000),
        "years_experience": (0, 50),
        "benefits_score": (0, 10),
        "job_description_length": (10, 50_000),
    }
    check_results = [
        *[all(values[name]) for name in required_columns],
        *[
            set(values[name]) <= {"", *allowed.split()}
            for name, allowed in allowed_codes.items()
        ],
        *[
            all(low <= number <= high for number in parse_numbers(name))
            for name, (low, high) in valid_ranges.items()
        ],
        set(parse_numbers("remote_ratio")) <= {0, 50, 100},
        len(set(values["job_id"])) == len(padded_rows),
        100 <= len(padded_rows) <= 500_000,
    ]
    return "loaded" if all(check_results) else "invalid", check_results.count(False)


def parse_records_in_python(lines):
    """Return each record's raw text as delimited by the csv module. An unterminated record keeps only its first line."""
    reader = csv.reader([*lines, "the end\n"])
    records = []
    start = 0
    for fields in reader:
        is_terminated = reader.line_num <= len(lines)
        if fields and start < len(lines):
            text = "".join(
                lines[start : reader.line_num if is_terminated else start + 1]
            )
            records.append(re.sub(r"(\r\n|\r|\n)\Z", "", text))
        start = reader.line_num
    return records


@pytest.mark.usefixtures("as_at_scale")
def test_multiline_records_are_joined_across_block_boundaries(spark):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "a", "\n", "\n", "\r", "\r\n"]
    contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randint(0, 120))) + "\n"
        for i in range(60)
    }
    files = {
        name: io.StringIO(text, newline="").readlines()
        for name, text in contents.items()
    }
    with assert_scalable_plans(spark):
        records_df = join_quoted_lines(
            make_df(spark, LINES_SCHEMA, make_delivery_lines(files)), block_lines=3
        )
        actual = records_df.select("file_name", "record_no", "line_text").collect()
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in enumerate(parse_records_in_python(lines))
    ]
    assert_same_rows(actual, expected)


def test_jdbc_table_supports_overwrite_append_and_partitioned_read(spark, tmp_path):
    # Derby is bundled with Spark and runs as an embedded in-memory database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    table = JdbcTable(
        "jdbc:derby:memory:jobs;create=true",
        "postings",
        split_by="row_no",
        connections=3,
    )
    postings_df = make_df(spark, POSTINGS_SCHEMA, [make_posting(i) for i in range(30)])
    table.replace(postings_df.limit(7))
    table.replace(postings_df.filter(col("row_no") < 20))
    table.append(postings_df.filter(col("row_no") >= 20))
    assert_same_rows(table.read(spark).collect(), postings_df.collect())
    assert table.read(spark).select(spark_partition_id()).distinct().count() == 3


def test_jdbc_string_columns_have_no_length_limit_unless_configured(spark):
    def get_write_options(table):
        mock_df = mock.Mock(schema=make_column_df(spark, "string", []).schema)
        table.append(mock_df)
        return mock_df.write.format("jdbc").options.call_args.kwargs

    assert "createTableColumnTypes" not in get_write_options(
        JdbcTable("jdbc:made-up", "postings")
    )
    fixed_length_table = JdbcTable("jdbc:made-up", "postings", text_type="CHAR(9)")
    assert (
        get_write_options(fixed_length_table)["createTableColumnTypes"] == "`v` CHAR(9)"
    )


def test_deduplicates_on_full_row_without_job_id(spark):
    postings_df = make_df(
        spark,
        POSTINGS_SCHEMA,
        [make_posting(1), make_posting(2), make_posting(3, company_name="Other")],
    ).drop("job_id")
    assert sorted(
        row.row_no for row in cleaning.clean_postings(postings_df).collect()
    ) == [1, 3]
    assert cleaning.cleaning_summary(postings_df).first().repeats_removed == 1


def test_duplicate_rows_must_match_column_by_column(spark):
    schema = {"a": "string", "b": "string", "x": "double"}
    distinct_rows = [
        ("ab", None, 1),
        (None, "ab", 1),
        ("a", "b", 1),
        ("ab", "", 1),
        ("", "ab", 1),
    ]
    duplicate_rows = [
        ("", "", 0.0),
        ("", "", -0.0),
        (None, None, None),
        (None, None, math.nan),
    ]
    df = make_df(
        spark,
        schema,
        [dict(zip(schema, row, strict=True)) for row in distinct_rows + duplicate_rows],
    )
    assert cleaning.count_duplicate_rows(df) == 2
