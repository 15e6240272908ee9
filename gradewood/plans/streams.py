"""Run streaming jobs over all available input and return their stored results.

When rerun with the same `output`, each job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.plans import duckdb_sql as sql
from gradewood.plans.submissions import (
    SCORED_UPLOADS_SQL,
    UPLOAD_COUNTS,
    UPLOAD_RESULTS_SQL,
)
from gradewood.schema import WINE
from gradewood.sources.scratch import temporary_location
from gradewood.streaming.measurements import LatestPredictions, RunningProfileJob
from gradewood.streaming.uploads import DailyAccuracy, RunningUploadF1, UploadScoring


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lines of each valid upload with their predictions and the upload's micro-F1."""
    job = UploadScoring(spark, data_dir, data_dir, output or temporary_location(spark))
    job.catch_up()
    return job.scored.read()


LINES_WITH_UPLOAD_F1_SQL = f"""
SELECT upload_id, line_no, quality, prediction,
    avg((prediction = quality)::INT) OVER (PARTITION BY upload_id) AS upload_f1
FROM ({SCORED_UPLOADS_SQL})
"""


def stream_upload_f1(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each accepted upload's running micro-F1 over the lines received so far."""
    job = RunningUploadF1(
        spark, data_dir, data_dir, output or temporary_location(spark)
    )
    job.catch_up()
    return job.results.read()


UPLOAD_F1_SQL = f"""
SELECT upload_id, n_rows, n_rejected, n_correct, n_correct / nullif(n_rows, 0) AS micro_f1
FROM {UPLOAD_COUNTS}
"""


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of received and scored uploads, and the latter's pooled accuracy."""
    job = DailyAccuracy(spark, data_dir, data_dir, output or temporary_location(spark))
    job.catch_up()
    return job.days.read()


DAILY_ACCURACY_SQL = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_uploads,
    count(*) FILTER (status = 'scored') AS n_scored, coalesce(sum(v.n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(v.n_correct), 0)::BIGINT AS n_correct, sum(v.n_correct) / sum(v.n_rows) AS accuracy
FROM uploads JOIN ({UPLOAD_RESULTS_SQL}) v USING (upload_id) GROUP BY received_day
"""


def stream_running_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running summary statistics of the incoming measurements."""
    job = RunningProfileJob(spark, data_dir, output or temporary_location(spark))
    job.catch_up()
    return job.profile.read()


MEASUREMENT_PROFILE_SQL = f"""
SELECT column_name, n_values, (SELECT count(*) FROM ungraded_samples) - n_values AS n_missing,
    mean, std, min_value, max_value
FROM {sql.profile_columns("ungraded_samples", WINE.features)} WHERE EXISTS (FROM ungraded_samples)
"""


def stream_score_ungraded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the predicted grade for each sample's latest complete measurement."""
    job = LatestPredictions(
        spark, data_dir, data_dir, output or temporary_location(spark)
    )
    job.catch_up()
    return job.predictions.read()


LATEST_PREDICTIONS_SQL = f"""
SELECT DISTINCT ON (sample_id) sample_id, measured_at, prediction
FROM {sql.scored("ungraded_samples")} WHERE {sql.IS_COMPLETE}
ORDER BY sample_id, measured_at DESC NULLS LAST, prediction
"""
