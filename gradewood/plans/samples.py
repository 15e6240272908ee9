"""Reproducible random sampling and oversampling of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradewood.functions.draws import DEFAULT_SEED
from gradewood.operators import sampling, uploads
from gradewood.operators.features import usable_rows
from gradewood.operators.metrics import score_summary
from gradewood.operators.profiling import STATISTICS, exact_profile
from gradewood.operators.sampling import DEFAULT_FRACTION
from gradewood.operators.scoring import predict
from gradewood.schema import WINE
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import SAMPLE_KEY, read_table
from gradewood.sources.model_store import load_forest


def exact_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `round(fraction * n)` training rows without replacement."""
    return _sample_training_rows(spark, data_dir, fraction, seed).sample()


def approx_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about `fraction` of the uploaded data lines, deduplicating only the sampled lines."""
    lines = read_table(spark, data_dir, "upload_lines")
    sampled_lines = sampling.bernoulli_sample(lines, uploads.LINE_KEY, fraction, seed)
    return uploads.deduplicate_data_lines(sampled_lines)


def oversample_training_set(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training table with an exact-size sample of its rows appended as `copy_no` 1."""
    oversampled = _sample_training_rows(spark, data_dir, fraction, seed).oversample()
    return oversampled.select(*SAMPLE_KEY, "copy_no", *WINE.columns)


def oversample_keyless_table(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the archive with an exact-size sample appended, sampling duplicate rows separately."""
    archive = read_table(spark, data_dir, "archive_samples")
    return sampling.oversample_keyless(archive, fraction, seed)


def oversampled_profile(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile the training table after oversampling, as used to train the forest."""
    sample = _sample_training_rows(spark, data_dir, fraction, seed)
    n_rows = lit(sample.n_rows + sample.n_drawn).cast("bigint").alias("n_rows")
    return exact_profile(sample.oversample(), WINE.columns).select(
        "column_name", n_rows, *STATISTICS
    )


def sampled_accuracy_estimate(
    spark: SparkSession,
    data_dir: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the current model's accuracy by scoring only a sample of the validation rows."""
    forest = load_forest(spark, data_dir)
    validation_df = usable_rows(read_table(spark, data_dir, "validation_samples"))
    validation_sample = sampling.draw_exact_sample(
        validation_df, SAMPLE_KEY, fraction, seed
    )
    return score_summary(
        predict(repartition_small_scan(validation_sample.sample()), forest), WINE.label
    ).select(
        lit(validation_sample.n_rows).cast("bigint").alias("n_rows"),
        col("n_rows").alias("n_sampled"),
        "n_correct",
        col("accuracy").alias("accuracy_estimate"),
    )


def _sample_training_rows(
    spark: SparkSession, data_dir: str, fraction: float, seed: int
) -> sampling.ExactSample:
    training_df = read_table(spark, data_dir, "training_samples")
    return sampling.draw_exact_sample(training_df, SAMPLE_KEY, fraction, seed)
