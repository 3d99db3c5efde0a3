"""Data preparation queries: cleaning, feature engineering, train/test splits and fitted transforms."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wagemill.ml import transforms
from wagemill.ml.persistence import StoredModel
from wagemill.ml.preprocessor import Preprocessor, PreprocessorModel
from wagemill.operators import cleaning, features, matrices, requests, splits
from wagemill.operators.runs import PREPROCESSING_EXPERIMENT
from wagemill.plans.preprocess import labelled_inputs, preprocess
from wagemill.plans.workspace import Workspace
from wagemill.schema import MATRIX_KEY, SALARY_FEATURES
from wagemill.session import materialize, new_scratch_dir, materialize_as_parquet
from wagemill.sources.run_records import Run
from wagemill.sources.tables import read_table, get_table_path
from wagemill.streaming.postings import CleanPostingsStream

logger = logging.getLogger(__name__)

NUMERIC_INPUTS = ("years_experience", "remote_ratio", "benefits_score")
CATEGORICAL_INPUTS = SALARY_FEATURES.categorical


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings by job, drop incomplete rows and unused columns, and log the dropped row counts."""
    cleaned_df, cleaning_stats = cleaning.clean_and_count(
        read_table(spark, data_dir, "postings")
    )
    logger.info("Cleaning: %s", cleaning_stats.asDict())
    return cleaned_df


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that cleaning drops as duplicates, drops as incomplete, and retains."""
    return cleaning.cleaning_summary(read_table(spark, data_dir, "postings"))


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the postings as a stream and return the resulting table, with one complete posting per job."""
    job = CleanPostingsStream(spark, new_scratch_dir(spark, "clean-postings"))
    return job.catch_up(get_table_path(data_dir, "postings")).postings()


def posting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven engineered features for each posting."""
    features_df = features.build_posting_features(
        read_table(spark, data_dir, "postings")
    )
    return features_df.select("row_no", *features.ENGINEERED_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the observed employment and remote types in long format, one row per posting and indicator."""
    prefixes = {"employment_label": "emp", "remote_type": "remote"}
    labels_df = features.build_analyst_view(
        read_table(spark, data_dir, "postings")
    ).select("row_no", *prefixes)
    return features.one_hot_long(labels_df, "row_no", prefixes)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the postings into reproducible random train and test sets, holding out exactly 20%."""
    return splits.train_test_split(
        read_table(spark, data_dir, "postings").select("row_no"), "row_no"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the train matrix rows to five equal-sized folds."""
    return splits.assign_folds(
        read_table(spark, data_dir, "train_matrix").select(MATRIX_KEY), MATRIX_KEY, 5
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the postings' numeric features with the exact median."""
    return _fit_and_transform(spark, data_dir, transforms.MedianImputer(NUMERIC_INPUTS))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the postings' categorical features with the mode."""
    return _fit_and_transform(
        spark, data_dir, transforms.ModeImputer(CATEGORICAL_INPUTS)
    )


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the postings' numeric features to bounds based on the interquartile range (IQR)."""
    return _fit_and_transform(spark, data_dir, transforms.IqrClipper(NUMERIC_INPUTS))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the postings' numeric features to zero mean and unit variance."""
    return _fit_and_transform(spark, data_dir, transforms.Standardizer(NUMERIC_INPUTS))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's categorical features with an ordinal encoder fitted on the postings."""
    encoder = _save_and_reload(
        spark,
        transforms.OrdinalEncoder(CATEGORICAL_INPUTS).fit(
            read_table(spark, data_dir, "postings")
        ),
    )
    requests_df = read_table(spark, data_dir, "score_requests").select(
        "request_id", *CATEGORICAL_INPUTS
    )
    return requests.once_per_request(encoder.transform(requests_df))


def fit_transform_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the cleaned postings and return its parameters for each of the 21 features."""
    return _fit_and_save_preprocessor(spark, data_dir).state()


def transform_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform valid requests into scaled features, using a preprocessor fitted on the postings and reloaded."""
    preprocessor = _fit_and_save_preprocessor(spark, data_dir)
    validated_df = requests.with_status(read_table(spark, data_dir, "score_requests"))
    accepted_df, _rejected_df = requests.accepted_and_rejected(validated_df)
    return preprocessor.transform(
        requests.once_per_request(requests.model_inputs(accepted_df, "request_id"))
    )


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the postings and return the union of the stored train and test matrices."""
    workspace = Workspace.scratch(spark, "preprocess")
    preprocess(read_table(spark, data_dir, "postings"), workspace)
    train_df, test_df = (
        table.read(spark).select(
            col(MATRIX_KEY).alias("row_no"), lit(name).alias("split_name"), "*"
        )
        for name, table in (
            ("train", workspace.train_matrix),
            ("test", workspace.test_matrix),
        )
    )
    return train_df.unionByName(test_df).drop(MATRIX_KEY)


def validate_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen pre-training validation checks on the train and test matrices."""
    return matrices.check_matrices(*read_matrices(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix sizes and the training label's mean and spread, and record them as an experiment run."""
    summary = materialize(matrices.split_summary(*read_matrices(spark, data_dir)))
    run = Run(PREPROCESSING_EXPERIMENT)
    run.note_split(summary.first())
    run.record(spark, Workspace.scratch(spark, "split-summary").runs)
    return summary


def read_matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test matrices from ``data_dir``."""
    return read_table(spark, data_dir, "train_matrix"), read_table(
        spark, data_dir, "test_matrix"
    )


def _fit_and_transform(
    spark: SparkSession, data_dir: str, estimator: transforms.CountsEstimator
) -> DataFrame:
    postings = read_table(spark, data_dir, "postings").select(
        "row_no", *estimator.getInputCols()
    )
    return _save_and_reload(spark, estimator.fit(postings)).transform(postings)


def _fit_and_save_preprocessor(spark: SparkSession, data_dir: str) -> PreprocessorModel:
    inputs = materialize_as_parquet(
        labelled_inputs(read_table(spark, data_dir, "postings"))
    )
    return _save_and_reload(spark, Preprocessor().fit(inputs))


def _save_and_reload(spark: SparkSession, model: StoredModel) -> StoredModel:
    """Save the fitted model for reuse on other data and return the copy loaded from storage."""
    path = new_scratch_dir(spark, "transform")
    model.save(path)
    logger.info("Saved the %s to %s", type(model).__name__, path)
    return type(model).load(path)
