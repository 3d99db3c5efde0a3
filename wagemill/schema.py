"""Column names and types for postings, scoring requests, feature matrices and logs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

TARGET = "salary_usd"
PREDICTION = "predicted_salary"
LOGGED_AT = "logged_at"
MATRIX_KEY = "row_id"

# The 19 columns of a job posting, in export order.
POSTING_TYPES = {
    "job_id": "string",
    "job_title": "string",
    "salary_usd": "bigint",
    "salary_currency": "string",
    "experience_level": "string",
    "employment_type": "string",
    "company_location": "string",
    "company_size": "string",
    "employee_residence": "string",
    "remote_ratio": "bigint",
    "required_skills": "string",
    "education_required": "string",
    "years_experience": "bigint",
    "industry": "string",
    "posting_date": "string",
    "application_deadline": "string",
    "job_description_length": "bigint",
    "benefits_score": "double",
    "company_name": "string",
}
POSTING_COLUMNS = tuple(POSTING_TYPES)

# Metadata columns added to every posting during ingestion.
BATCH_METADATA_TYPES = {"batch_id": "string", "ingested_at": "string"}

# The 16 fields of a salary scoring request.
REQUIRED_REQUEST_TYPES = {
    "years_experience": "bigint",
    "remote_ratio": "bigint",
    "benefits_score": "double",
    "experience_level": "string",
    "employment_type": "string",
    "job_title": "string",
    "company_location": "string",
    "employee_residence": "string",
    "company_size": "string",
    "education_required": "string",
    "industry": "string",
}
REQUEST_TYPES = {
    **REQUIRED_REQUEST_TYPES,
    "salary_currency": "string",
    "required_skills": "array<string>",
    "days_open": "bigint",
    "posting_date": "string",
    "application_deadline": "string",
}
REQUEST_ID_TYPES = {"request_id": "bigint", "request_ts": "timestamp_ntz"}
CACHE_CLEAR_TYPES = {"clear_id": "bigint", "cleared_at": "timestamp_ntz"}


def encoded_name(column: str) -> str:
    """Return the name of a categorical column after label encoding."""
    return f"{column}_encoded"


@dataclass(frozen=True)
class FeatureGroups:
    """Model inputs, grouped by how they are preprocessed."""

    numeric: tuple[str, ...]
    ordinal: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw input columns, in the order supplied at scoring time."""
        return (*self.numeric, *self.categorical, *self.ordinal, *self.flags)

    @property
    def outputs(self) -> tuple[str, ...]:
        """The feature matrix columns, in order."""
        return (
            *self.numeric,
            *self.ordinal,
            *map(encoded_name, self.categorical),
            *self.flags,
        )


# The 21 inputs of the salary model.
SALARY_FEATURES = FeatureGroups(
    numeric=(
        "years_experience",
        "remote_ratio",
        "benefits_score",
        "days_open",
        "num_skills",
        "same_country",
        "exp_x_skills",
        "benefits_x_exp",
    ),
    ordinal=("experience_encoded",),
    categorical=(
        "job_title",
        "company_location",
        "company_size",
        "employee_residence",
        "education_required",
        "industry",
        "salary_currency",
    ),
    flags=(
        "emp_full_time",
        "emp_part_time",
        "emp_freelance",
        "remote_onsite",
        "remote_remote",
    ),
)
MODEL_INPUTS = SALARY_FEATURES.inputs
FEATURES = SALARY_FEATURES.outputs

# The drift log schema (one row per prediction) and the columns monitored for drift.
LOG_TYPES = {
    **dict.fromkeys(FEATURES, "double"),
    PREDICTION: "double",
    LOGGED_AT: "string",
}
MONITORED_COLUMNS = (*FEATURES, TARGET)


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"{table_name} lacks the columns {missing_columns}")
