"""Incrementally maintain a table of clean postings, deduplicated by job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wagemill.operators.cleaning import deduplicate, is_complete, nans_to_nulls
from wagemill.operators.joins import join_null_safe, lookup_join
from wagemill.schema import POSTING_TYPES, to_ddl
from wagemill.session import materialize, create_small_df
from wagemill.sources import files
from wagemill.sources.key_index import ROWS_PER_BUCKET, KeyIndex
from wagemill.streaming.job import StreamJob

_INDEX_TYPES = {"job_id": "string", "row_no": "bigint"}


class CleanPostingsStream(StreamJob):
    """Deduplicates postings by ``job_id``, keeping the lowest ``row_no`` regardless of arrival order.

    Upserts are merge-on-read, so stored rows are never rewritten. A batch appends only postings for new jobs or
    with a lower ``row_no``, recording the superseded row in ``replaces``, and :meth:`postings` filters out the
    superseded rows. Incomplete postings are stored too, because they still suppress their job's duplicates.
    Existing rows are looked up in an index, so a batch reads only what its own jobs need, regardless of history size.
    """

    input_types = {"row_no": "bigint", **POSTING_TYPES}

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(spark, folder)

        def read_batch(batch_no: int) -> DataFrame:
            return spark.read.schema(to_ddl(_INDEX_TYPES)).parquet(
                f"{self._table}/batch_no={batch_no}"
            )

        self.index = KeyIndex(
            spark,
            f"{self.folder}/index",
            _INDEX_TYPES,
            "job_id",
            read_batch,
            rows_per_bucket,
        )

    def merge_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        candidates_df = deduplicate(nans_to_nulls(batch_df))
        if batch_no == 0:
            upserts_df = candidates_df.withColumn("replaces", lit(None).cast("bigint"))
        else:
            upserts_df = self._challenge_stored(materialize(candidates_df), batch_no)
        upserts_df.write.mode("overwrite").parquet(f"{self._table}/batch_no={batch_no}")

    def postings(self) -> DataFrame:
        """Return the current posting for each job, excluding incomplete postings."""
        stored_df = self._stored()
        replaced_df = stored_df.select(col("replaces").alias("row_no")).dropna()
        return (
            stored_df.filter(is_complete())
            .join(replaced_df, "row_no", "left_anti")
            .select(*self.input_types)
        )

    def _challenge_stored(self, candidates_df: DataFrame, batch_no: int) -> DataFrame:
        job_ids_df = candidates_df.select("job_id")
        index_df = self.index.near(job_ids_df, batch_no)
        matched_df = lookup_join(
            index_df, job_ids_df, ["job_id"], ["row_no"], "left_semi", nulls_match=True
        )
        current_df = matched_df.groupBy("job_id").agg(F.min("row_no").alias("replaces"))
        should_upsert = col("replaces").isNull() | (col("row_no") < col("replaces"))
        return join_null_safe(candidates_df, current_df, ["job_id"], "left").filter(
            should_upsert
        )

    @property
    def _table(self) -> str:
        return f"{self.folder}/postings"

    def _stored(self) -> DataFrame:
        schema = to_ddl(
            {**self.input_types, "replaces": "bigint", "batch_no": "bigint"}
        )
        if not files.exists(self.spark, self._table):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self._table)
