"""Document keys, and helpers for joining operator results back to the input rows.

Operators work on narrow DataFrames with internal column names, which avoids collisions with the caller's
columns. A result column replaces an input column of the same name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc", "version"]
_NULL_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class Documents:
    """A DataFrame of texts with integer ids, which may be null or duplicated.

    Operators identify a document by the composite key of ``doc`` (its id) and ``version`` (a hash of its id and
    text). Rows with a null id sort last. Rows with the same id and text are one document and share one result.
    A null text is treated as an empty string.
    """

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def id(self) -> Column:
        return quoted_col(self.id_column).cast("bigint")

    @property
    def text(self) -> Column:
        return coalesce(quoted_col(self.text_column).cast("string"), lit(""))

    @property
    def key(self) -> list[Column]:
        doc_id = coalesce(self.id, lit(_NULL_ID_SENTINEL))
        return [doc_id.alias("doc"), xxhash64(doc_id, self.text).alias("version")]

    def keyed(self) -> DataFrame:
        """Return ``doc``, ``version`` and ``text`` for every row."""
        return self.rows.select(*self.key, self.text.alias("text"))

    def with_findings(self, findings: DataFrame, result_struct: Column) -> DataFrame:
        """Left join ``findings`` on the document key and add the fields of ``result_struct`` to every row.

        ``findings`` must have at most one row per document key. ``result_struct`` may reference ``text`` and the
        columns of ``findings``, which are null for unmatched documents.
        """
        joined = self._numbered_with_key().join(findings, DOCUMENT_KEY, "left")
        return _append_result_columns(
            joined, self.rows.columns, self.text_column, result_struct
        )

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the rows whose document key is not in ``excluded_keys``."""
        return self._restored(
            self._numbered_with_key().join(excluded_keys, DOCUMENT_KEY, "left_anti")
        )

    def one_row_of_each(self, selected_keys: DataFrame) -> DataFrame:
        """Return the rows whose document key is in ``selected_keys``, deduplicated by that key."""
        matched = self._numbered_with_key().join(
            selected_keys, DOCUMENT_KEY, "left_semi"
        )
        return self._restored(matched.dropDuplicates(DOCUMENT_KEY))

    def _numbered_with_key(self) -> DataFrame:
        return self.rows.select("*", *self.key).toDF(
            *_positional_names(self.rows.columns), *DOCUMENT_KEY
        )

    def _restored(self, positional_df: DataFrame) -> DataFrame:
        return positional_df.select(*_positional_names(self.rows.columns)).toDF(
            *self.rows.columns
        )


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def with_result_columns(
    df: DataFrame, text_column: str, result_struct: Column
) -> DataFrame:
    """Add the fields of ``result_struct`` to every row. It can reference ``text_column`` as a non-null ``text``."""
    return _append_result_columns(
        df.toDF(*_positional_names(df.columns)), df.columns, text_column, result_struct
    )


def _positional_names(names: Sequence[str]) -> list[str]:
    return [f"_{position}" for position in range(len(names))]


def _append_result_columns(
    positional_df: DataFrame,
    names: Sequence[str],
    text_column: str,
    result_struct: Column,
) -> DataFrame:
    aliases = _positional_names(names)
    text = col(aliases[[name.lower() for name in names].index(text_column.lower())])
    with_text = positional_df.withColumn("text", coalesce(text.cast("string"), lit("")))
    # Use a generator so the struct is evaluated once. Spark would inline a plain expression into every filter on it.
    result_fields = inline(array(result_struct))
    result_names = {name.lower() for name in with_text.select(result_fields).columns}
    passthrough = [
        col(alias).alias(name)
        for alias, name in zip(aliases, names)
        if name.lower() not in result_names
    ]
    return with_text.select(*passthrough, result_fields)
