"""Tests for reassembling multiline CSV records with quoted line breaks. The malformed text is synthetic."""

from tests.plan_checks import capture_plans
from tests.rows import LINES_SCHEMA, make_delivery_lines, make_df
from wagemill.sources.quoted_lines import join_quoted_lines


def test_joins_lines_without_parsing_fields(spark):
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        make_delivery_lines({"a.csv": ['1,"a\n', "\n", 'b"\r\n', "2,c\n"]}),
    )
    with capture_plans(spark) as plans:
        records = join_quoted_lines(lines_df).select("record_no", "line_text").collect()
    assert sorted(records) == [(0, '1,"a\n\nb"'), (1, "2,c")]
    assert not any(
        "regexp_extract_all" in plan or "regexp_replace" in plan for plan in plans
    )
