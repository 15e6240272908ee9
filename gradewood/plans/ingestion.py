"""Validate and ingest user uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.jobs import ingest
from gradewood.operators import audits, uploads
from gradewood.operators.parsing import parse_lines
from gradewood.operators.uploads import UPLOAD_ID
from gradewood.plans import duckdb_sql as sql
from gradewood.sources.catalog import read_table, read_uploads
from gradewood.sources.scratch import temporary_location


def ingest_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of accepted uploads into a typed table and quarantine invalid lines."""
    output = output or temporary_location(spark)
    return ingest.load_uploads(*read_uploads(spark, data_dir), output)["samples"]


UPLOADED_SAMPLES_SQL = f"""
SELECT upload_id, line_no, {sql.FEATURES}, quality::INT AS quality
FROM {sql.parsed(sql.ACCEPTED_LINES, "fault IS NULL")}
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine uploaded lines that would fail training or scoring, with the offending column."""
    lines = read_table(spark, data_dir, "upload_lines")
    return ingest.quarantine_lines(lines, output or temporary_location(spark))[
        "quarantine"
    ]


BAD_LINES_SQL = f"""
SELECT upload_id, line_no, fault,
    {sql.COLUMN_NAMES}[CASE fault WHEN 'bad_number' THEN list_position(kinds, 'bad')
                                  WHEN 'missing_feature' THEN list_position(kinds, 'missing')
                                  WHEN 'bad_grade' THEN 12 END] AS column_name,
    len(fields)::INT AS n_fields, line_text
FROM {sql.parsed(sql.UPLOAD_LINES, "fault IS NOT NULL")}
"""


def upload_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's file name, header field count, and whether the header is a data row."""
    return uploads.check_upload_format(*read_uploads(spark, data_dir))


INTAKE_CHECK_SQL = f"""
SELECT upload_id, coalesce(ends_with(file_name, '.csv'), false) AS accepted,
    len(fields)::INT AS header_fields, coalesce(len(fields) = 12, false) AS width_ok,
    line_no IS NOT NULL AND fault IS NULL AS header_is_sample, coalesce(n, 0) AS n_data_lines
FROM uploads
LEFT JOIN {sql.classify_lines(f"(FROM {sql.UPLOAD_LINES} WHERE line_no = 1)")} USING (upload_id)
LEFT JOIN (
    SELECT upload_id, count(*) AS n FROM {sql.UPLOAD_LINES} WHERE {sql.IS_DATA_LINE} GROUP BY ALL
) USING (upload_id)
"""


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric conversion counts and the most frequent invalid value per uploaded column."""
    return audits.coercion_report(
        read_table(spark, data_dir, "upload_lines"), UPLOAD_ID
    )


COERCION_REPORT_SQL = f"""
WITH texts AS (
    SELECT column_name, kind, field, count(*) AS n
    FROM (
        SELECT unnest({sql.COLUMN_NAMES}) AS column_name, unnest(kinds) AS kind,
            unnest(fields) AS field
        FROM {sql.parsed(sql.UPLOAD_LINES, "len(fields) = 12")}
    ) GROUP BY ALL
)
SELECT column_name, sum(if(kind = 'number', n, 0))::BIGINT AS n_numbers,
    sum(if(kind = 'missing', n, 0))::BIGINT AS n_missing,
    sum(if(kind = 'bad', n, 0))::BIGINT AS n_bad,
    first(field ORDER BY n DESC, field) FILTER (kind = 'bad') AS top_bad_text,
    max(if(kind = 'bad', n, 0)) AS top_bad_count
FROM (SELECT unnest({sql.COLUMN_NAMES}) AS column_name) LEFT JOIN texts USING (column_name)
GROUP BY ALL
"""


def upload_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, non-missing count and inferred type per accepted upload and column."""
    uploads_df, lines = read_uploads(spark, data_dir)
    accepted_ids = uploads.filter_accepted_uploads(uploads_df).select(UPLOAD_ID)
    return audits.infer_column_types(parse_lines(lines), UPLOAD_ID).join(
        accepted_ids, UPLOAD_ID
    )


COLUMN_INFO_SQL = f"""
SELECT upload_id, column_name, count(*) AS n_rows, count(*) FILTER (kind = 'number') AS n_present,
    if(bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')), 'int64', 'float64') inferred_type
FROM (
    SELECT upload_id, unnest({sql.COLUMN_NAMES}) AS column_name, unnest(kinds) AS kind,
        unnest(fields) AS field
    FROM {sql.parsed(sql.ACCEPTED_LINES, sql.IS_PARSABLE)}
) GROUP BY upload_id, column_name
"""


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the model input: a feature vector and grade for each usable training sample."""
    samples = read_table(spark, data_dir, "training_samples")
    vectors = ingest.assemble_vectors(
        samples, output or temporary_location(spark), strict=strict
    )
    return vectors.select("sample_id", "features", "quality")


FEATURE_VECTORS_SQL = f"""
SELECT sample_id, [{sql.FEATURES}] AS features, quality FROM training_samples WHERE {sql.IS_USABLE}
"""
