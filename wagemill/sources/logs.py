"""Prediction logs: Parquet files whose schema evolves with the model's features."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    split_part,
    when,
)

from wagemill.functions.text import decode_path
from wagemill.operators.monitoring import log_status
from wagemill.schema import LOGGED_AT, MATRIX_KEY, PREDICTION, TARGET, to_ddl
from wagemill.session import create_small_df
from wagemill.sources import files
from wagemill.sources.drift_log import DriftLog

_LAYOUT_FILE = "_layout.json"
_RECURSIVE_PARQUET_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    "recursiveFileLookup": "true",
}


@dataclass(frozen=True)
class _LogLayout:
    """A log's schema metadata. ``since`` maps each current column to the generation in which it was last added.

    Every schema change starts a new generation, whose files are stored in their own directory. ``types`` also
    tracks dropped columns that exist only in older files.
    """

    generation: int
    since: dict[str, int]
    types: dict[str, str]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, or all ``*.parquet`` files under a directory recursively. Raise if none are found.

    A log managed by :func:`append_to_log` is read with its current schema, and a workspace's drift log is read
    without its retracted entries. Any other log is read with the merged schema of its files. Columns are matched
    by name and are null for files that lack them.
    """
    managed_df = _read_managed_log(spark, path)
    return (
        _read_with_merged_schema(
            spark, [path] if files.exists(spark, path) else [], path
        )
        if managed_df is None
        else managed_df
    )


def read_named_logs(
    spark: SparkSession, log_dir: str, name_pattern: str = "*"
) -> DataFrame:
    """Union the ``<name>.parquet`` logs in a directory, keeping all columns and adding each row's ``log_name``."""
    names = files.glob_names(spark, f"{log_dir}/{name_pattern}.parquet")
    managed_logs = {
        name: df
        for name in names
        if (df := _read_managed_log(spark, f"{log_dir}/{name}")) is not None
    }
    logs = [(lit(name), df) for name, df in managed_logs.items()]
    if len(managed_logs) < len(names) or not names:
        encoded_name = split_part(
            col("_metadata.file_path"),
            lit("/"),
            lit(files.get_path_depth(spark, log_dir) + 1),
        )
        unmanaged_df = _read_with_merged_schema(
            spark,
            [f"{log_dir}/{name}" for name in names if name not in managed_logs],
            log_dir,
        )
        logs.append((decode_path(encoded_name), unmanaged_df))
    named_dfs = [
        df.select(
            regexp_replace(name_col, r"\.parquet\z", "").alias("log_name"),
            *df.drop("log_name").columns,
        )
        for name_col, df in logs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), named_dfs
    )


def _read_stored_layout(spark: SparkSession, path: str) -> _LogLayout | None:
    has_layout = files.is_directory(spark, path) and files.exists(
        spark, f"{path}/{_LAYOUT_FILE}"
    )
    return (
        _LogLayout(**files.read_json(spark, f"{path}/{_LAYOUT_FILE}"))
        if has_layout
        else None
    )


def _read_managed_log(spark: SparkSession, path: str) -> DataFrame | None:
    if DriftLog(spark, path).exists():
        return DriftLog(spark, path).read()
    layout = _read_stored_layout(spark, path)
    if layout is None:
        return None
    schema = to_ddl({name: layout.types[name] for name in layout.since})
    generation = regexp_extract(
        col("_metadata.file_path"), r"/generation-([0-9]+)/[^/]+\z", 1
    ).try_cast("int")
    columns = [
        when(generation >= since, col(name)).alias(name) if since else name
        for name, since in layout.since.items()
    ]
    return (
        spark.read.options(**_RECURSIVE_PARQUET_OPTIONS)
        .schema(schema)
        .parquet(path)
        .select(*columns)
    )


def _read_with_merged_schema(
    spark: SparkSession, paths: list[str], search_path: str
) -> DataFrame:
    try:
        return spark.read.options(**_RECURSIVE_PARQUET_OPTIONS).parquet(
            *paths, mergeSchema=True
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(
                f"there is no Parquet file at {search_path}"
            ) from error
        raise


def get_log_status(spark: SparkSession, path: str) -> DataFrame:
    """Return the log's record count, column count and freshness. A missing log has zero records and columns."""
    try:
        return log_status(read_log(spark, path))
    except FileNotFoundError:
        empty_status_df = log_status(create_small_df(spark, [], f"{LOGGED_AT} string"))
        return empty_status_df.withColumn("n_columns", lit(0).cast("bigint"))


def get_training_layout(matrix_df: DataFrame) -> dict[str, str]:
    """Return the log schema for a model matrix: its features in order, then the prediction and the timestamp."""
    return {
        **dict(matrix_df.drop(MATRIX_KEY, TARGET).dtypes),
        PREDICTION: "double",
        LOGGED_AT: "string",
    }


@dataclass(frozen=True)
class LayoutChange:
    """The columns dropped from and added to a stored log."""

    dropped: list[str]
    added: list[str]


def append_to_log(df: DataFrame, path: str, layout: Mapping[str, str]) -> LayoutChange:
    """Append to the log directory, creating it if needed, and evolve its schema to ``layout`` (names and types).

    Existing files are never rewritten, so the cost depends only on the new rows and an interrupted append cannot
    corrupt existing data. All readers in this module exclude dropped columns. If a later layout adds a dropped
    column back, it is null in all earlier rows.
    """
    spark = df.sparkSession
    if DriftLog(spark, path).exists():
        raise ValueError(
            f"the drift log at {path} has a fixed layout, and takes rows through DriftLog.append"
        )
    old_layout = _read_stored_layout(spark, path) or _build_initial_layout(
        spark, path, layout
    )
    type_conflicts = [
        name
        for name, data_type in layout.items()
        if old_layout.types.get(name, data_type) != data_type
    ]
    if type_conflicts:
        raise ValueError(f"the log at {path} holds {type_conflicts} with other types")
    generation = old_layout.generation + (old_layout.since.keys() != layout.keys())
    new_layout = _LogLayout(
        generation,
        {name: old_layout.since.get(name, generation) for name in layout},
        old_layout.types | dict(layout),
    )
    if list(new_layout.since) != list(old_layout.since) or not _read_stored_layout(
        spark, path
    ):
        files.write_json(spark, f"{path}/{_LAYOUT_FILE}", asdict(new_layout))
    aligned_columns = [
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in layout.items()
    ]
    df.select(*aligned_columns).write.mode("append").parquet(
        f"{path}/generation-{generation}"
    )
    return LayoutChange(
        dropped=[name for name in old_layout.since if name not in layout],
        added=[name for name in layout if name not in old_layout.since],
    )


def _build_initial_layout(
    spark: SparkSession, path: str, layout: Mapping[str, str]
) -> _LogLayout:
    try:
        types = dict(read_log(spark, path).dtypes)
    except FileNotFoundError:
        types = dict(layout)
    return _LogLayout(0, dict.fromkeys(types, 0), types)
