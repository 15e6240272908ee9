"""Score the typed tables with the current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.jobs import score
from gradewood.operators import scoring
from gradewood.operators.sampling import preview
from gradewood.plans import duckdb_sql as sql
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import SAMPLE_KEY, read_table
from gradewood.sources.model_store import load_forest
from gradewood.sources.scratch import temporary_location


def predict_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class scores, probabilities and the prediction for each complete validation sample."""
    samples = repartition_small_scan(read_table(spark, data_dir, "validation_samples"))
    return scoring.grade_probabilities(
        samples, load_forest(spark, data_dir), "sample_id"
    )


CLASS_PROBABILITIES_SQL = f"""
SELECT sample_id, grade, raw_score, raw_score / round(list_sum(totals)) AS probability,
    grade = prediction AS is_prediction
FROM (
    SELECT *, generate_subscripts(totals, 1)::INT - 1 AS grade, unnest(totals) AS raw_score
    FROM {sql.scored("validation_samples")}
)
"""


def preview_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and return only the 20 validation rows with the lowest IDs."""
    first_rows = preview(read_table(spark, data_dir, "validation_samples"), SAMPLE_KEY)
    return scoring.predict(first_rows, load_forest(spark, data_dir))


SCORED_PREVIEW_SQL = f"""
SELECT sample_id, {sql.FEATURES}, quality, prediction
FROM {sql.scored("(FROM validation_samples ORDER BY sample_id LIMIT 20)")}
"""


def score_ungraded_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the predicted grade and its probability for each unlabelled measurement."""
    samples = read_table(spark, data_dir, "ungraded_samples")
    return score.score_table(samples, data_dir, output or temporary_location(spark))[
        "scored"
    ]


UNGRADED_PREDICTIONS_SQL = f"""
SELECT sample_id, measured_at, prediction,
    totals[prediction + 1] / round(list_sum(totals)) AS probability
FROM {sql.scored("ungraded_samples")}
"""


def export_scored_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the scored archive as semicolon-delimited CSV and return the exported rows."""
    samples = read_table(spark, data_dir, "archive_samples")
    return score.export_scored(samples, data_dir, output or temporary_location(spark))[
        "export"
    ]


SCORED_ARCHIVE_SQL = f"""
SELECT {sql.FEATURES}, quality, prediction
FROM {sql.scored("archive_samples")} WHERE {sql.IS_COMPLETE}
"""


def score_test_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the valid lines of the `.csv` test files and export them as semicolon-delimited CSV."""
    lines = read_table(spark, data_dir, "test_lines")
    return score.score_files(
        spark, lines, data_dir, output or temporary_location(spark)
    )["export"]


SCORED_TEST_LINES_SQL = f"""
SELECT object_key, line_no, {sql.FEATURES}, quality::INT AS quality, prediction
FROM {sql.scored(sql.parsed("test_lines", "fault IS NULL AND ends_with(object_key, '.csv')"))}
"""


def score_unlabelled_files(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Score and export the `.csv` files that contain only features; return the exported rows."""
    lines = read_table(spark, data_dir, "ungraded_lines")
    output = output or temporary_location(spark)
    tables = score.score_files(
        spark, lines, data_dir, output, labelled=False, strict=strict
    )
    return tables["export"]


# With a dummy label appended, a line is valid if and only if it can be scored without a label.
_LINES_WITH_DUMMY_LABEL = f"""(
    SELECT object_key, line_no, line_text || ';0' AS line_text
    FROM ungraded_lines WHERE {sql.IS_DATA_LINE} AND ends_with(object_key, '.csv')
)"""
SCORED_UNLABELLED_LINES_SQL = f"""
SELECT object_key, line_no, {sql.FEATURES}, prediction
FROM {sql.scored(sql.parsed(_LINES_WITH_DUMMY_LABEL, "fault IS NULL"))}
"""
