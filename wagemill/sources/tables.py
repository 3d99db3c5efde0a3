"""Table storage backed by Parquet directories or JDBC databases."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wagemill.schema import text_columns
from wagemill.sources import files


class StoredTable(Protocol):
    """A table that jobs read and write. Both write methods create the table if it does not exist."""

    def read(self, spark: SparkSession) -> DataFrame: ...

    def replace(self, df: DataFrame) -> None: ...

    def append(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a Parquet file or directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table with one version per run. A JSON document points to the current version."""

    document: str
    of_run: Callable[[str], ParquetTable]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.of_run(files.read_json(spark, self.document)["run_id"]).read(spark)


@dataclass(frozen=True)
class JdbcTable:
    """A database table, created from the schema of the first DataFrame written to it.

    ``options`` are passed to Spark's JDBC source and include the credentials. Reads are partitioned into at most
    ``connections`` ranges of the integer column ``split_by``, and writes have the same connection limit.
    String columns use the database's unbounded text type unless ``text_type`` overrides it.
    """

    url: str
    name: str
    split_by: str | None = None
    connections: int = 16
    text_type: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self._options(fetchsize="10000"))
        if self.split_by is None:
            return reader.load()
        lower_bound, upper_bound = (
            reader.load().agg(F.min(self.split_by), F.max(self.split_by)).first()
        )
        return reader.options(
            partitionColumn=self.split_by,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
        ).load()

    def replace(self, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its definition, indexes and grants."""
        self._writer(df).option("truncate", "true").mode("overwrite").save()

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        text_types = ", ".join(
            f"`{name}` {self.text_type}" for name in text_columns(df)
        )
        ddl_options = (
            {"createTableColumnTypes": text_types}
            if self.text_type and text_types
            else {}
        )
        return df.write.format("jdbc").options(
            **self._options(batchsize="10000", **ddl_options)
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        table_options = {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": str(self.connections),
        }
        return {**defaults, **self.options, **table_options}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data directory."""
    return ParquetTable(get_table_path(data_dir, name)).read(spark)
