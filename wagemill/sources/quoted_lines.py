"""Reassemble multiline CSV records (line breaks in quoted fields) without reading a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. There are only two quote states, so each block
of lines is evaluated for both. A cheap pass over one row per block then resolves each block's actual start state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    lit,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
)

from wagemill.functions.csv_fields import ends_inside_quotes
from wagemill.operators.joins import lookup_join
from wagemill.session import materialize, materialize_as_parquet

_BLOCK_KEY = ["file_name", "block"]
_QUOTE_STATES = {"outside": False, "inside": True}


def join_quoted_lines(lines_df: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Combine lines into one row per CSV record, with the ``line_no`` of the record's first line.

    Input lines must include their line terminators. ``record_no`` starts at 0 in each file. Empty lines between
    records are dropped. A record with an unclosed quote consumes the rest of its file; only its first line, which
    shows the open quote, is returned.
    """
    text = col("line_text")
    has_quote = text.contains('"')
    transitions_df = lines_df.withColumns(
        {
            "block": floor(col("line_no") / block_lines),
            "filled": ~text.isin("\n", "\r", "\r\n"),
            "if_outside": has_quote & ends_inside_quotes(text),
            "if_inside": ~has_quote | ends_inside_quotes(concat(lit('"'), text)),
        }
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    line_states_df = _compose_quote_transitions(
        transitions_df, block_window
    ).withColumns(
        {
            f"continues_{state}": lag(f"if_{state}", default=starts_inside).over(
                block_window
            )
            for state, starts_inside in _QUOTE_STATES.items()
        }
    )
    record_counts = {
        state: count_if(col("filled") & ~col(f"continues_{state}"))
        for state in _QUOTE_STATES
    }
    line_states_df = materialize_as_parquet(
        line_states_df.withColumns(
            {
                f"records_{state}": n.over(_cumulative_window(block_window))
                for state, n in record_counts.items()
            }
        )
    )

    resolved_df = lookup_join(
        line_states_df,
        _compute_block_start_states(line_states_df),
        _BLOCK_KEY,
        ["line_no"],
        "inner",
    )
    is_continuation = _select_by_start_state("continues")
    ends_inside = _select_by_start_state("if")
    resolved_df = resolved_df.withColumn(
        "record_no", col("records_before") + _select_by_start_state("records") - 1
    )
    resolved_df = resolved_df.filter(is_continuation | col("filled"))
    is_unclosed = col("record_no").eqNullSafe(col("open_record"))
    single_line_df = resolved_df.filter(~is_continuation & (~ends_inside | is_unclosed))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_df = (
        resolved_df.filter((is_continuation | ends_inside) & ~is_unclosed)
        .groupBy("file_name", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "").alias("line_text"),
        )
    )
    records_df = multiline_df.unionByName(single_line_df.select(*multiline_df.columns))
    # A record's last line is never empty, so this strips only one line terminator.
    trimmed_text = rtrim(text, lit("\r\n")).alias("line_text")
    return records_df.select("line_no", "file_name", trimmed_text, "record_no")


def _compute_block_start_states(line_states_df: DataFrame) -> DataFrame:
    """Compute each block's start state (``starts_inside``), ``records_before`` offset and file's ``open_record``."""
    state_columns = ("if_outside", "if_inside", "records_outside", "records_inside")
    blocks_df = line_states_df.groupBy(*_BLOCK_KEY).agg(
        *[max_by(name, "line_no").alias(name) for name in state_columns]
    )
    # These windows process one row per block, not every line of a file.
    file_window = Window.partitionBy("file_name").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_states_df = _compose_quote_transitions(blocks_df, file_window).withColumn(
        "starts_inside", lag("if_outside", default=False).over(file_window)
    )
    n_records = _select_by_start_state("records")
    return materialize(
        start_states_df.select(
            *_BLOCK_KEY,
            "starts_inside",
            (F.sum(n_records).over(_cumulative_window(file_window)) - n_records).alias(
                "records_before"
            ),
            when(
                last("if_outside").over(full_file_window),
                F.sum(n_records).over(full_file_window) - 1,
            ).alias("open_record"),
        )
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes for each start state. A transition
    preserves the state, toggles it, or resets it to a constant, so only the last reset and later toggles matter.
    """
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    toggled = col("swapped")
    last_reset = last(
        when(if_outside == if_inside, if_outside != toggled), ignorenulls=True
    ).over(_cumulative_window(window))
    parity_df = transitions_df.withColumn(
        "swapped",
        count_if(if_outside & ~if_inside).over(_cumulative_window(window)) % 2 == 1,
    )
    states = {
        "if_outside": coalesce(last_reset, lit(False)),
        "if_inside": coalesce(last_reset, lit(True)),
    }
    return parity_df.withColumns(
        {name: state != toggled for name, state in states.items()}
    ).drop("swapped")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _select_by_start_state(prefix: str) -> Column:
    return when(col("starts_inside"), col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )
