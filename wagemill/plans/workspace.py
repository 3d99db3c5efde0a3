"""Storage layout for the tables and artifacts shared between jobs."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from wagemill.session import new_scratch_dir
from wagemill.sources.tables import ParquetTable, VersionedTable, StoredTable

# Names of the run artifacts that can be loaded for serving, and the run ID used for manually added artifacts.
MODEL = "model"
MODEL_FILE = "model_file"
PREPROCESSOR = "preprocessor"
LOCAL_RUN = "local"


@dataclass(frozen=True)
class Workspace:
    """A directory on shared storage. Postings and monitoring metrics can be stored in a database instead."""

    root: str
    postings_store: StoredTable | None = None
    metrics_store: StoredTable | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty workspace in the session's shared directory."""
        return cls(new_scratch_dir(spark, purpose))

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, *parts: str) -> ParquetTable:
        """Return a Parquet table under the workspace root."""
        return ParquetTable(self.path(*parts))

    def report(self, name: str) -> str:
        """Return the path of the latest JSON report with the given name."""
        return self.path("reports", f"{name}.json")

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run's artifact. Later runs never overwrite it, so served artifacts stay intact."""
        return self.path("artifacts", run_id, name)

    def run_matrix(self, run_id: str, split: str) -> ParquetTable:
        """Return the 'train' or 'test' matrix produced by a run."""
        return ParquetTable(self.artifact(run_id, f"{split}_matrix"))

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def postings(self) -> StoredTable:
        return self.postings_store or self.table("postings")

    @property
    def train_matrix(self) -> VersionedTable:
        return VersionedTable(
            self.matrix_metadata, partial(self.run_matrix, split="train")
        )

    @property
    def test_matrix(self) -> VersionedTable:
        return VersionedTable(
            self.matrix_metadata, partial(self.run_matrix, split="test")
        )

    @property
    def matrix_metadata(self) -> str:
        return self.path("matrices", "metadata.json")

    @property
    def runs(self) -> ParquetTable:
        return self.table("runs")

    @property
    def serving(self) -> str:
        return self.path("serving")

    @property
    def cache_clears(self) -> ParquetTable:
        return self.table("cache_clears")

    @property
    def drift_log(self) -> str:
        return self.path("drift_log")

    @property
    def audit_log(self) -> ParquetTable:
        return self.table("audit_log")

    @property
    def monitor_runs(self) -> StoredTable:
        return self.metrics_store or self.table("monitor_runs")

    @property
    def alerts(self) -> str:
        return self.path("alerts")
