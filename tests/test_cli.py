"""End-to-end CLI tests, from ingesting CSV files on disk to building the dashboard."""

import json

import pyarrow.parquet as pq
import pytest

from tests.rows import to_csv_lines, make_posting
from wagemill.cli import main
from wagemill.sources.tables import get_table_path


@pytest.fixture
def command(spark, workspace, capsys):
    """Yield a function that runs a CLI command in the test session and returns its exit code and parsed JSON output."""
    original_timezone = spark.conf.get("spark.sql.session.timeZone")

    def run(*args):
        exit_code = main([*map(str, args), "--workspace", workspace.root])
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout else None

    yield run
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_end_to_end_from_ingest_to_dashboard(command, sample_dir, tmp_path):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    lines = (
        pq.read_table(get_table_path(sample_dir, "posting_lines"))
        .to_pandas()
        .sort_values("line_no")
    )
    for name, file_lines in lines.groupby("file_name").line_text:
        (input_dir / name).write_text("\n".join(file_lines), encoding="utf-8")

    def run_checked(*args):
        exit_code, output = command(*args)
        assert exit_code == 0
        return output

    n_loaded = run_checked("ingest", input_dir)["rows_loaded"]
    assert run_checked("reload")["rows_loaded"] == n_loaded > 0
    assert run_checked("preprocess")["train_rows"] < n_loaded
    run_id = run_checked("train", "--trees", 5, "--trials", 0)["run_id"]
    assert (
        run_checked("deploy", get_table_path(sample_dir, "score_requests"))[
            "model_version"
        ]
        == run_id
    )
    assert not run_checked("log-status")["exists"]
    score_summary = run_checked(
        "score", get_table_path(sample_dir, "score_requests"), "--audit"
    )
    assert (
        score_summary["model_version"] == run_id and score_summary["requests"]["ok"] > 0
    )
    run_checked("serve", get_table_path(sample_dir, "request_bodies"))
    assert run_checked("clear-cache")["status"] == "success"
    metrics = run_checked("monitor", "--days", 100)
    assert (
        metrics["n_current_rows"]
        == run_checked("log-status")["n_records"]
        > score_summary["requests"]["ok"]
    )
    assert (
        run_checked("dashboard")["tiles"][0]["alert_triggered"]
        == metrics["alert_triggered"]
    )


def test_failed_commands_return_nonzero_exit_code(command, tmp_path):
    assert command("ingest", tmp_path / "absent") == (1, None)
    (tmp_path / "short.csv").write_text("job_id\nJ1\n")
    assert command("ingest", tmp_path / "short.csv") == (1, None)
    assert command("watch-postings", tmp_path / "absent") == (1, None)
    assert command("monitor") == (1, None)
    assert command("train") == (1, None)


def test_ingest_report_includes_every_input_file(command, spark, workspace, tmp_path):
    valid_csv = "\n".join(to_csv_lines([make_posting(i) for i in range(100)]))
    contents = {
        "zero.csv": "",
        "UP.CSV": valid_csv,
        "_u.csv": valid_csv,
        "break.csv": valid_csv.replace("Python, ", "Python,\n"),
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_text(content)
    for options, status in (((), "unreadable"), (("--multiline",), "loaded")):
        assert command("ingest", tmp_path / "in", *options)[0] == 0
        report = dict(
            workspace.table("reports", "ingest")
            .read(spark)
            .select("file_name", "status")
            .collect()
        )
        assert report == {
            "zero.csv": "unreadable",
            "UP.CSV": "loaded",
            "_u.csv": "unreadable",
            "break.csv": status,
        }
