"""Queries for profiling tables and column distributions."""

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import correlation, drift, estimates, profiling, quality
from pinpost.operators.cleaning import columns_of_type, numeric_columns
from pinpost.operators.profiling import FloatProfile
from pinpost.queries.tables import read_raw_table


def _load_raw_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "coords_raw")


def _load_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "stored_postcodes")


def _load_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "enriched_rows")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw input."""
    return quality.table_shape(_load_raw_coordinates(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the new results."""
    return quality.null_counts(_load_new_results(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the new results tend to be missing together."""
    return quality.missing_patterns(_load_new_results(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position, type, missing and distinct counts, and string lengths per stored column."""
    return quality.column_summary(_load_stored_results(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the new results with per-column quality metrics and any distribution statistics."""
    return profiling.table_profile(_load_new_results(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, quartiles, range and skewness per numeric result column."""
    df = _load_stored_results(spark, data_dir)
    return FloatProfile(df, numeric_columns(df)).summary()


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the raw coordinates."""
    return FloatProfile(_load_raw_coordinates(spark, data_dir)).histogram()


def density_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each raw coordinate column."""
    return FloatProfile(_load_raw_coordinates(spark, data_dir)).density()


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the raw coordinates."""
    df = _load_raw_coordinates(spark, data_dir)
    return estimates.approx_quantiles(df, columns_of_type(df))


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of float columns in the results table."""
    return correlation.pearson_correlation(_load_stored_results(spark, data_dir))


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations, robust to outliers, for the stored float columns."""
    return correlation.spearman_correlation(_load_stored_results(spark, data_dir))


def result_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored and new results for each shared numeric column."""
    return drift.measure_drift(
        _load_stored_results(spark, data_dir), _load_new_results(spark, data_dir)
    )
