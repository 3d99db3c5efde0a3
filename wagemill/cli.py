"""Command-line interface with one subcommand per job. Each prints its result as JSON and exits 0 only on success."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wagemill.ml.boosting import BASELINE, BoostSettings
from wagemill.ml.tuning import Search
from wagemill.operators import dashboard
from wagemill.operators.monitoring import WINDOW_DAYS
from wagemill.operators.validation import POSTING_SUITE, Suite
from wagemill.plans import deploy, ingest, monitor, preprocess, reports, score, train
from wagemill.plans.csv_to_model import csv_to_model
from wagemill.plans.model_choice import choose_model
from wagemill.plans.workspace import Workspace
from wagemill.schema import CACHE_CLEAR_TYPES, to_ddl
from wagemill.session import build_session, create_small_df
from wagemill.sources.deliveries import read_csv, read_delivery_lines
from wagemill.sources.drift_log import DriftLog
from wagemill.sources.files import collect_as_records, exists, read_json
from wagemill.sources.logs import read_log, get_log_status
from wagemill.sources.tables import JdbcTable, ParquetTable
from wagemill.streaming.job import StreamJob
from wagemill.streaming.monitoring import DriftStream, QualityStream
from wagemill.streaming.postings import CleanPostingsStream
from wagemill.streaming.requests import CacheTrafficStream
from wagemill.streaming.serving import ServingStream

logger = logging.getLogger(__name__)

# Spark config keys with this prefix, such as spark.wagemill.jdbc.user, are passed as JDBC connection options.
JDBC_CONF_PREFIX = "spark.wagemill.jdbc."

CommandResult = dict[str, Any]
Command = Callable[[SparkSession, Workspace, Namespace], CommandResult]


class JobFailed(Exception):
    """Raised when a job runs to completion but does not meet its success criteria."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wagemill").setLevel(logging.INFO)
    try:
        spark = build_session(args.master)
        result = args.command(spark, _build_workspace(spark, args), args)
    except (JobFailed, FileNotFoundError, ValueError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    print(json.dumps(result, indent=2, default=str))
    return 0


def _ingest(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Validate the input CSV files and overwrite the postings table with those that pass."""
    lines_df = read_delivery_lines(spark, args.deliveries, args.multiline)
    totals = ingest.ingest_totals(
        ingest.ingest(lines_df, workspace, _build_validation_suite(args))
    )
    if not totals["files_loaded"]:
        raise JobFailed(
            f"none of the {totals['files_delivered']} files passed; see the ingest report"
        )
    return totals


def _reload(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Reload the postings table using only the staged data."""
    return asdict(
        ingest.reload_from_staging(spark, workspace, _build_validation_suite(args))
    )


def _preprocess(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Build train and test matrices from the postings and save the fitted transforms."""
    return asdict(
        preprocess.preprocess(_read_postings(spark, workspace, args), workspace)
    )


def _train(spark: SparkSession, workspace: Workspace, args: Namespace) -> CommandResult:
    """Train and evaluate a model on the workspace's matrices, then save it and record the run."""
    train_matrix, test_matrix, preprocessor = preprocess.read_prepared(spark, workspace)
    return asdict(
        train.train(
            train_matrix,
            test_matrix,
            workspace,
            preprocessor,
            *_build_training_settings(args),
        )
    )


def _run_training_pipeline(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Ingest, preprocess, train and check readiness in one run."""
    lines_df = read_delivery_lines(spark, args.deliveries, args.multiline)
    result = csv_to_model(
        lines_df,
        workspace,
        args.build_id,
        _build_validation_suite(args),
        *_build_training_settings(args),
    ).first()
    if not result.ready:
        raise JobFailed("no file passed; see the ingest report")
    return result.asDict()


def _score(spark: SparkSession, workspace: Workspace, args: Namespace) -> CommandResult:
    """Score a table of typed requests with the best recorded model."""
    requests_df = ParquetTable(args.input).read(spark)
    model = choose_model(spark, workspace).model
    if args.cached:
        responses_df = score.serve(
            requests_df,
            _get_cache_clears_table(spark, workspace, args).read(spark),
            model,
            workspace,
            args.batch_id,
        )
    else:
        responses_df = score.score(requests_df, model, workspace, args.batch_id)
    if args.audit:
        score.audit_predictions(requests_df, model, workspace)
    return {
        "model_version": model.version,
        "requests": dict(responses_df.groupBy("status").count().collect()),
    }


def _deploy(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Smoke-test the best loadable model, its cache and its drift log on a table of requests."""
    if (
        not deploy.deploy(ParquetTable(args.input).read(spark), workspace)
        .first()
        .healthy
    ):
        raise JobFailed(
            f"the deployment is not healthy; see {workspace.report('deployment')}"
        )
    return read_json(spark, workspace.report("deployment"))


def _clear_cache(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Clear the serving cache and report the number of entries removed."""
    return asdict(deploy.clear_cache(spark, workspace, args.at))


def _log_status(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Report whether the drift log exists, along with its record count, columns and latest timestamp."""
    path = args.log or workspace.drift_log
    [status] = collect_as_records(get_log_status(spark, path))
    log_exists = status["n_columns"] > 0
    return {
        "exists": log_exists,
        **status,
        "columns": read_log(spark, path).drop("entry_no").columns if log_exists else [],
    }


def _monitor(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Compare recent predictions with the training data and raise an alert if needed."""
    drift_log = DriftLog(spark, args.log or workspace.drift_log)
    log_df = (
        drift_log.recent(args.days)
        if drift_log.exists()
        else read_log(spark, drift_log.path)
    )
    metrics = monitor.monitor(
        _baseline(spark, workspace, args), log_df, workspace, args.days
    ).first()
    if metrics is None:
        raise JobFailed("the log has no usable row, or the baseline is empty")
    return metrics.asDict()


def _backfill(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Backfill the monitoring metrics for every day in the log."""
    log_df = read_log(spark, args.log or workspace.drift_log)
    history_df = monitor.backfill(
        _baseline(spark, workspace, args), log_df, workspace, args.days
    )
    return {"days": dict(history_df.groupBy("status").count().collect())}


def _dashboard(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Refresh the dashboard's time series and print its tiles and gauges."""
    runs_df = workspace.monitor_runs.read(spark)
    time_range = dashboard.TimeRange(args.start, args.end)
    workspace.table("dashboard", "series").replace(
        dashboard.time_series(runs_df, time_range)
    )
    return {
        "tiles": collect_as_records(dashboard.status_tiles(runs_df)),
        "gauges": collect_as_records(dashboard.gauge_bands(runs_df, time_range)),
    }


def _profile(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Write a full data profile of the postings or any other table."""
    path = workspace.report("full_profile")
    profile_df = reports.write_profile(
        _read_postings(spark, workspace, args).drop("row_no"), path, full=True
    )
    return {
        "report": path,
        "warnings": dict(profile_df.select("column_name", "warnings").collect()),
    }


def _serve(spark: SparkSession, workspace: Workspace, args: Namespace) -> CommandResult:
    """Serve a stream of JSON requests using the cache and the best recorded model."""
    model = choose_model(spark, workspace).model
    return _run_streaming_job(
        ServingStream(
            spark, workspace, model, _get_cache_clears_table(spark, workspace, args)
        ),
        args,
    )


def _watch_traffic(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Count hourly rejections, cache hits and cache misses in a stream of typed requests."""
    clears_table = _get_cache_clears_table(spark, workspace, args)
    return _run_streaming_job(
        CacheTrafficStream(spark, workspace.path("streams", "traffic"), clears_table),
        args,
    )


def _watch_postings(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Clean and deduplicate a stream of postings, keeping one per job."""
    return _run_streaming_job(
        CleanPostingsStream(spark, workspace.path("streams", "postings")), args
    )


def _watch_quality(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Compute daily completeness scores for a streaming prediction log."""
    return _run_streaming_job(
        QualityStream(spark, workspace.path("streams", "quality")), args
    )


def _watch_drift(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> CommandResult:
    """Compute sliding-window drift scores for a streaming prediction log."""
    baseline_df = _baseline(spark, workspace, args)
    return _run_streaming_job(
        DriftStream(spark, workspace.path("streams", "drift"), baseline_df, args.days),
        args,
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> CommandResult:
    job.start(
        job.watch(args.input, args.files_per_batch), args.every
    ).awaitTermination()
    return {"folder": job.folder}


def _build_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    if args.database is None:
        return Workspace(args.workspace)
    conf_items = spark.conf.getAll.items()
    jdbc_options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in conf_items
        if key.startswith(JDBC_CONF_PREFIX)
    }
    return Workspace(
        args.workspace,
        postings_store=JdbcTable(
            args.database, "postings", split_by="row_no", options=jdbc_options
        ),
        metrics_store=JdbcTable(args.database, "monitor_runs", options=jdbc_options),
    )


def _build_validation_suite(args: Namespace) -> Suite:
    return replace(POSTING_SUITE, max_rows=args.max_rows)


def _build_training_settings(args: Namespace) -> tuple[BoostSettings, Search]:
    baseline_settings = BoostSettings(
        n_trees=args.trees, n_partitions=args.fit_partitions
    )
    return baseline_settings, Search(
        n_trials=args.trials, budget_seconds=args.tuning_seconds
    )


def _get_cache_clears_table(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> ParquetTable:
    if args.clears is None and not exists(spark, workspace.cache_clears.path):
        workspace.cache_clears.append(
            create_small_df(spark, [], to_ddl(CACHE_CLEAR_TYPES))
        )
    return args.clears or workspace.cache_clears


def _read_postings(
    spark: SparkSession, workspace: Workspace, args: Namespace
) -> DataFrame:
    if args.table is None:
        return workspace.postings.read(spark)
    return (
        read_csv(spark, args.table)
        if args.table.endswith(".csv")
        else ParquetTable(args.table).read(spark)
    )


def _baseline(spark: SparkSession, workspace: Workspace, args: Namespace) -> DataFrame:
    return (args.baseline or workspace.train_matrix).read(spark)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "deliveries": {"help": "a CSV file, or a folder of them"},
    "input": {"help": "a Parquet file, or a folder of them"},
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--table": {
        "help": "a Parquet table or .csv file to read instead of the stored postings"
    },
    "--max-rows": {
        "type": int,
        "default": POSTING_SUITE.max_rows,
        "help": "most rows in a valid batch",
    },
    "--trees": {
        "type": int,
        "default": BASELINE.n_trees,
        "help": "trees of the baseline model",
    },
    "--fit-partitions": {
        "type": int,
        "help": "partitions of a fit; by default they follow from its rows",
    },
    "--trials": {
        "type": int,
        "default": Search.n_trials,
        "help": "trials if the baseline needs tuning",
    },
    "--tuning-seconds": {
        "type": float,
        "default": Search.budget_seconds,
        "help": "time budget of tuning",
    },
    "--build-id": {
        "help": "the name of this run; give it again to resume at a failed stage"
    },
    "--batch-id": {
        "help": "the name under which the drift log takes these requests once"
    },
    "--cached": {
        "action": "store_true",
        "help": "answer repeats within an hour from a cache, and log only misses",
    },
    "--at": {"type": datetime.fromisoformat, "help": "UTC; by default now"},
    "--audit": {
        "action": "store_true",
        "help": "also append every prediction to the audit log",
    },
    "--log": {"help": "a prediction log to read instead of the workspace's drift log"},
    "--baseline": {
        "type": ParquetTable,
        "help": "a matrix to use instead of the workspace's train matrix",
    },
    "--days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "length of the monitored window",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "UTC; by default seven days before the end",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "UTC; by default the time of the newest run",
    },
    "--clears": {
        "type": ParquetTable,
        "help": "a table of clears to use instead of those of clear-cache",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
    },
    "--files-per-batch": {"type": int, "help": "most new files in one micro-batch"},
}

_TRAINING_ARGS = ("--trees", "--fit-partitions", "--trials", "--tuning-seconds")
_STREAMING_ARGS = ("input", "--every", "--files-per-batch")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "ingest": (_ingest, ["deliveries", "--multiline", "--max-rows"]),
    "reload": (_reload, ["--max-rows"]),
    "profile": (_profile, ["--table"]),
    "preprocess": (_preprocess, ["--table"]),
    "train": (_train, _TRAINING_ARGS),
    "csv-to-model": (
        _run_training_pipeline,
        ["deliveries", "--multiline", "--build-id", "--max-rows", *_TRAINING_ARGS],
    ),
    "deploy": (_deploy, ["input"]),
    "score": (_score, ["input", "--batch-id", "--cached", "--clears", "--audit"]),
    "clear-cache": (_clear_cache, ["--at"]),
    "log-status": (_log_status, ["--log"]),
    "monitor": (_monitor, ["--log", "--baseline", "--days"]),
    "backfill": (_backfill, ["--log", "--baseline", "--days"]),
    "dashboard": (_dashboard, ["--start", "--end"]),
    "serve": (_serve, [*_STREAMING_ARGS, "--clears"]),
    "watch-traffic": (_watch_traffic, [*_STREAMING_ARGS, "--clears"]),
    "watch-postings": (_watch_postings, _STREAMING_ARGS),
    "watch-quality": (_watch_quality, _STREAMING_ARGS),
    "watch-drift": (_watch_drift, [*_STREAMING_ARGS, "--baseline", "--days"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wagemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--workspace", required=True, help="the folder that holds the jobs' outputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--database", help="a JDBC URL, to keep the postings and monitor runs there"
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
