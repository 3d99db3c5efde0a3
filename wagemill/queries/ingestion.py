"""Queries for parsing delivered CSV files, and for validating and loading postings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import cleaning, validation
from wagemill.plans.ingest import ingest, reload_from_staging
from wagemill.plans.workspace import Workspace
from wagemill.session import materialize
from wagemill.sources.deliveries import Deliveries
from wagemill.sources.staging import write_staging
from wagemill.sources.tables import read_table

logger = logging.getLogger(__name__)


def csv_read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record of the delivered files into a typed posting, flagging malformed lines."""
    return Deliveries(read_table(spark, data_dir, "posting_lines")).postings()


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and extra columns of each delivered file, compared with the postings schema."""
    return (
        Deliveries(read_table(spark, data_dir, "posting_lines"))
        .check_headers()
        .drop("data_lines")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the SQL type of each column in each delivered file."""
    return Deliveries(read_table(spark, data_dir, "posting_lines")).infer_types()


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered files, load those that pass, and return one status row per file."""
    return ingest(
        read_table(spark, data_dir, "posting_lines"), Workspace.scratch(spark, "ingest")
    ).drop("failures")


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the postings as a single CSV batch, then rebuild the table from staging and return it."""
    workspace = Workspace.scratch(spark, "reload")
    write_staging(
        cleaning.add_batch_metadata(read_table(spark, data_dir, "postings")),
        workspace.staging,
    )
    reload_from_staging(spark, workspace)
    return workspace.postings.read(spark)


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 19 ingest checks on the postings, log a summary, and return the result of each check."""
    results = materialize(_validate_postings(spark, data_dir))
    logger.info("Validation: %s", validation.summarize_suite(results).first().asDict())
    return results


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the postings pass ingest validation, with check counts and the names of failed checks."""
    return validation.summarize_suite(_validate_postings(spark, data_dir))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 invalid values for each failed column check."""
    return validation.unexpected_values(
        read_table(spark, data_dir, "postings"), "row_no"
    )


def posting_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting that fails an ingest check, with all of its violations."""
    invalid_postings = validation.violations(
        read_table(spark, data_dir, "postings"), "row_no"
    )
    return invalid_postings.select("row_no", "job_id", "violations")


def invalid_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with unparseable dates or a deadline that is not after the posting date."""
    invalid_postings = cleaning.find_invalid_date_ranges(
        read_table(spark, data_dir, "postings")
    )
    return invalid_postings.select("row_no", "job_id", "problem", "days_open")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics on duplicate postings."""
    return cleaning.duplicate_summary(
        read_table(spark, data_dir, "postings").drop("row_no")
    )


def _validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.run_suite(
        cleaning.add_batch_metadata(
            read_table(spark, data_dir, "postings").drop("row_no")
        )
    )
