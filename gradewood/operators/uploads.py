"""Validate, parse and score uploaded files, and report a result for each upload.

`uploads` has one row per `upload_id`, with `received_at` and `file_name`. `lines` holds their
text, keyed by `upload_id` and `line_no`; redelivery may produce any number of exact duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, try_divide, when

from gradewood.forest import Forest
from gradewood.functions.fields import CSV_SUFFIX, field_count, has_csv_suffix
from gradewood.functions.values import quoted
from gradewood.operators import parsing, verdicts
from gradewood.operators.joins import join_lines
from gradewood.operators.metrics import confusion_counts
from gradewood.operators.redelivery import (
    count_lines,
    deduplicate_lines,
    get_file_lines,
)
from gradewood.operators.scoring import predict, predict_by_model
from gradewood.schema import WINE, SampleSchema
from gradewood.sources.scratch import ScratchDir

UPLOAD_ID = "upload_id"
LINE_KEY = (UPLOAD_ID, "line_no")


def filter_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose file name ends in `.csv` (case-sensitive)."""
    return uploads.filter(col("file_name").endswith(CSV_SUFFIX))


def rejection_reason() -> Column:
    """Return the reason an upload is rejected by file name alone, or null if it is accepted."""
    is_name_missing = coalesce(col("file_name"), lit("")) == ""
    return when(is_name_missing, verdicts.NO_NAME).when(
        ~has_csv_suffix("file_name"), verdicts.NOT_CSV
    )


def deduplicate_data_lines(lines: DataFrame) -> DataFrame:
    """Filter to data lines and remove redelivered duplicates."""
    return deduplicate_lines(lines.filter(parsing.is_data_line()))


def parse_distinct_lines(lines: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Deduplicate and parse the data lines of all uploads, regardless of file name."""
    return parsing.parse_text(deduplicate_data_lines(lines), schema)


def parse_accepted_lines(
    uploads: DataFrame, lines: DataFrame, schema: SampleSchema = WINE
) -> DataFrame:
    """Deduplicate and parse the data lines of accepted uploads."""
    return _parse_matching_lines(
        filter_accepted_uploads(uploads).select(UPLOAD_ID),
        lines,
        schema,
        may_repeat=False,
    )


def _parse_matching_lines(
    uploads: DataFrame, lines: DataFrame, schema: SampleSchema, may_repeat: bool
) -> DataFrame:
    # Filter after the join so it can locate each upload's runs of lines without reading the text.
    matched_lines = get_file_lines(uploads, lines, UPLOAD_ID, may_repeat)
    return parsing.parse_text(matched_lines.filter(parsing.is_data_line()), schema)


def evaluate_uploads(uploads: DataFrame, lines: DataFrame, forest: Forest) -> DataFrame:
    """Add `status` and metrics to every upload in a single scan, without shuffling lines."""
    return _evaluate_parsed_uploads(
        uploads, parsing.parse_lines(lines, forest.schema), forest
    )


def evaluate_upload_batch(
    uploads: DataFrame, lines: DataFrame, forest: Forest
) -> DataFrame:
    """Like `evaluate_uploads`, but parse only the lines of this batch's accepted uploads."""
    accepted_ids = filter_accepted_uploads(uploads).select(UPLOAD_ID)
    return _evaluate_parsed_uploads(
        uploads,
        _parse_matching_lines(accepted_ids, lines, forest.schema, may_repeat=True),
        forest,
    )


def _evaluate_parsed_uploads(
    uploads: DataFrame, parsed: DataFrame, forest: Forest
) -> DataFrame:
    scored = predict(parsed, forest)
    line_counts = verdicts.aggregate_distinct_line_counts(
        scored, forest.schema.label, [UPLOAD_ID]
    )
    return verdicts.judge_files(uploads, line_counts, UPLOAD_ID, rejection_reason())


def score_valid_uploads(
    scratch: ScratchDir,
    uploads: DataFrame,
    parsed: DataFrame,
    forest: Forest,
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the scored rows of uploads that pass validation, and a status report for all uploads.

    `parsed` must contain each of their data lines exactly once, and may include lines from other
    uploads. Each output row has its key, the sample's `columns`, `prediction` and its upload's
    `upload_f1`. Each line is parsed and scored once, and both DataFrames read from `scratch`.
    """
    schema = forest.schema
    sample_columns = [
        quoted(name) for name in schema.columns if name in (*columns, schema.label)
    ]
    scored = scratch.keep(
        predict(parsed, forest).select(
            *LINE_KEY, *sample_columns, "fault", "prediction"
        )
    )
    line_counts = verdicts.aggregate_line_counts(scored, schema.label, [UPLOAD_ID])
    report = scratch.keep(
        verdicts.judge_files(uploads, line_counts, UPLOAD_ID, rejection_reason())
    )
    valid_uploads = report.filter(verdicts.is_scored()).selectExpr(
        UPLOAD_ID, "micro_f1 AS upload_f1"
    )
    rows = join_lines(parsing.valid_samples(scored, schema), valid_uploads, UPLOAD_ID)
    return (
        rows.select(*LINE_KEY, *map(quoted, columns), "prediction", "upload_f1"),
        report,
    )


def evaluate_uploads_by_model(
    uploads: DataFrame,
    lines: DataFrame,
    forests: Mapping[int, Forest],
    model_id: Column,
) -> DataFrame:
    """Evaluate each accepted upload with no invalid lines, using the forest selected by `model_id`.

    An upload with no selected model keeps its `n_rows` and has null metrics.
    """
    schema = next(iter(forests.values())).schema
    model_assignments = filter_accepted_uploads(uploads).select(
        UPLOAD_ID, model_id.alias("model_id")
    )
    parsed = _parse_matching_lines(model_assignments, lines, schema, may_repeat=True)
    scored = predict_by_model(parsed, forests, "model_id")
    n_correct = when(col("model_id").isNotNull(), col("n_correct"))
    return (
        verdicts.aggregate_distinct_line_counts(
            scored, schema.label, [UPLOAD_ID, "model_id"]
        )
        .filter(col("n_rejected") == 0)
        .select(UPLOAD_ID, "model_id", "n_rows", n_correct.alias("n_correct"))
        .withColumn("micro_f1", try_divide("n_correct", "n_rows"))
    )


def compute_upload_confusion(
    uploads: DataFrame, lines: DataFrame, forest: Forest
) -> DataFrame:
    """Compute confusion matrix counts over all valid lines of accepted uploads.

    Lines are pre-aggregated per upload before the join with `uploads` to avoid shuffling them.
    """
    label = forest.schema.label
    samples = parsing.valid_samples(
        parsing.parse_lines(lines, forest.schema), forest.schema
    )
    group_columns = (UPLOAD_ID, label, "prediction")
    per_upload = (
        count_lines(predict(samples, forest), group_columns)
        .groupBy(*group_columns)
        .agg(F.sum("n_lines").alias("n_lines"))
        .join(filter_accepted_uploads(uploads).select(UPLOAD_ID), UPLOAD_ID)
    )
    return confusion_counts(per_upload, label, weight="n_lines")


def check_upload_format(
    uploads: DataFrame, lines: DataFrame, schema: SampleSchema = WINE
) -> DataFrame:
    """Check each upload's file name, header field count, and whether the header is a data row."""
    is_header = col("line_no") == parsing.HEADER_LINE_NO
    header_text_only = lines.filter(is_header | parsing.is_data_line()).withColumn(
        "line_text", when(is_header, col("line_text"))
    )
    per_upload = (
        count_lines(header_text_only, [UPLOAD_ID, "line_text"])
        .transform(parsing.parse_text, schema)
        .groupBy(UPLOAD_ID)
        .agg(
            F.max(field_count(col("line_text"), schema.delimiter)).alias(
                "header_fields"
            ),
            bool_or(parsing.is_valid()).alias("header_is_sample"),
            F.sum(when(isnull("line_text"), col("n_lines"))).alias("n_data_lines"),
        )
    )
    return uploads.join(per_upload, UPLOAD_ID, "left").select(
        UPLOAD_ID,
        has_csv_suffix("file_name").alias("accepted"),
        "header_fields",
        col("header_fields").eqNullSafe(len(schema.columns)).alias("width_ok"),
        col("header_is_sample").eqNullSafe(True).alias("header_is_sample"),
        coalesce("n_data_lines", lit(0)).alias("n_data_lines"),
    )
