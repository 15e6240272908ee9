"""Query plans for scoring user-uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from gradewood.jobs.history import evaluate_point_in_time
from gradewood.jobs.uploads import ScoredFiles, validate_and_score_uploads
from gradewood.operators import uploads
from gradewood.plans import duckdb_sql as sql
from gradewood.plans.ingestion import COLUMN_INFO_SQL
from gradewood.schema import WINE
from gradewood.sources.catalog import read_uploads
from gradewood.sources.model_store import load_forest
from gradewood.sources.registry import ModelRegistry
from gradewood.sources.scratch import temporary_location

SCORED_UPLOAD_LINES = sql.scored(sql.parsed(sql.ACCEPTED_LINES))
UPLOAD_COUNTS = sql.aggregate_line_counts(SCORED_UPLOAD_LINES, "upload_id")


def score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all samples from uploads that pass validation, with their predicted grades."""
    output = output or temporary_location(spark)
    return validate_and_score_uploads(
        spark, data_dir, data_dir, output, describe=False
    )["scored"]


SCORED_UPLOADS_SQL = f"""
SELECT upload_id, line_no, {sql.FEATURES}, TRY_CAST(quality AS INT) AS quality, prediction
FROM {SCORED_UPLOAD_LINES} QUALIFY count(fault) OVER (PARTITION BY upload_id) = 0
"""


def upload_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro-F1 of each upload, or the reason it was not scored."""
    report_df = uploads.evaluate_uploads(
        *read_uploads(spark, data_dir), load_forest(spark, data_dir)
    )
    return report_df.select(
        "upload_id", "file_name", "status", "n_rows", "n_correct", "micro_f1"
    )


UPLOAD_RESULTS_SQL = f"""
SELECT upload_id, file_name,
    CASE WHEN coalesce(file_name, '') = '' THEN 'no_name'
         WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
         WHEN t.n_rows IS NULL THEN 'empty'
         WHEN t.n_rejected > 0 THEN 'faulty' ELSE 'scored' END AS status,
    if(status = 'scored', t.n_rows, NULL) AS n_rows,
    if(status = 'scored', t.n_correct, NULL) AS n_correct,
    if(status = 'scored', t.n_correct / t.n_rows, NULL) AS micro_f1
FROM uploads LEFT JOIN {UPLOAD_COUNTS} t USING (upload_id)
"""


def answer_uploads_in_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full upload job; return each accepted upload's status, preview and column profile."""
    tables = validate_and_score_uploads(
        spark, data_dir, data_dir, output or temporary_location(spark)
    )
    preview_lines = sort_array(collect_list(struct("line_no", "line_text"))).alias(
        "texts"
    )
    position = array_position(lit(list(WINE.columns)), col("column_name"))
    column_stats = sort_array(
        collect_list(struct(position, "n_present", "inferred_type"))
    )
    profile_aggs = F.max("n_rows").alias("n_parsable"), column_stats.alias("columns")
    return (
        uploads.filter_accepted_uploads(tables["report"])
        .join(
            tables["preview"].groupBy("upload_id").agg(preview_lines),
            "upload_id",
            "left",
        )
        .join(
            tables["columns"].groupBy("upload_id").agg(*profile_aggs),
            "upload_id",
            "left",
        )
        .selectExpr(
            "upload_id",
            "status",
            "coalesce(texts.line_text, array()) AS preview",
            "coalesce(n_parsable, 0) AS n_parsable",
            "columns.n_present AS n_present",
            "columns.inferred_type AS inferred_types",
            "micro_f1",
        )
    )


_IN_COLUMN_ORDER = f"ORDER BY list_position({sql.COLUMN_NAMES}, column_name)"
FULL_RESPONSES_SQL = f"""
SELECT upload_id, status, coalesce(texts[:20], []) AS preview,
    coalesce(n_parsable, 0) AS n_parsable, n_present, inferred_types, micro_f1
FROM ({UPLOAD_RESULTS_SQL})
LEFT JOIN (
    SELECT upload_id, list(line_text ORDER BY line_no) AS texts
    FROM {sql.ACCEPTED_LINES} WHERE {sql.IS_DATA_LINE} GROUP BY upload_id
) USING (upload_id)
LEFT JOIN (
    SELECT upload_id, max(n_rows) AS n_parsable, list(n_present {_IN_COLUMN_ORDER}) AS n_present,
        list(inferred_type {_IN_COLUMN_ORDER}) AS inferred_types
    FROM ({COLUMN_INFO_SQL}) GROUP BY upload_id
) USING (upload_id)
WHERE ends_with(file_name, '.csv')
"""


def replace_reuploaded_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge uploads into the scored files table, keeping the latest upload per file name."""
    scored_files = ScoredFiles(
        spark, output or temporary_location(spark), load_forest(spark, data_dir)
    )
    scored_files.merge(*read_uploads(spark, data_dir))
    return scored_files.read()


LATEST_SCORED_FILES_SQL = f"""
SELECT file_name, line_no, upload_id, quality, prediction
FROM ({SCORED_UPLOADS_SQL}) JOIN (
    FROM uploads
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, upload_id DESC) = 1
) USING (upload_id)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted grades across all uploads."""
    return uploads.compute_upload_confusion(
        *read_uploads(spark, data_dir), load_forest(spark, data_dir)
    )


CONFUSION_SQL = f"""
SELECT quality::INT AS quality, prediction, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY quality) AS share_of_grade
FROM {SCORED_UPLOAD_LINES} WHERE fault IS NULL GROUP BY quality, prediction
"""


def score_uploads_with_model_at_arrival(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Score each valid upload with the model that was current when it was received."""
    return evaluate_point_in_time(
        *read_uploads(spark, data_dir), ModelRegistry(spark, data_dir)
    )


_LINES_WITH_MODEL = f"""(
    FROM {sql.parsed(sql.ACCEPTED_LINES)} JOIN (
        SELECT upload_id, first(model_id ORDER BY saved_at DESC, model_id DESC) AS at_arrival
        FROM uploads LEFT JOIN forest_models ON saved_at <= received_at GROUP BY ALL
    ) USING (upload_id)
)"""
SCORES_AT_ARRIVAL_SQL = f"""
SELECT upload_id, at_arrival AS model_id, n_rows,
    if(at_arrival IS NULL, NULL, n_correct) AS n_correct,
    if(at_arrival IS NULL, NULL, n_correct / n_rows) AS micro_f1
FROM {sql.aggregate_line_counts(sql.scored(_LINES_WITH_MODEL, "at_arrival"), "upload_id, at_arrival")}
WHERE n_rejected = 0
"""
