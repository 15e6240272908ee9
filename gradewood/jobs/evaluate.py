"""Evaluate a stored model on labelled files, overall or per file, without retraining."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get, lit, when

from gradewood.errors import MissingTreesError
from gradewood.forest import Forest
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.functions.fields import has_csv_suffix
from gradewood.jobs.inputs import (
    Source,
    open_source,
    parse_and_materialize,
    parse_source,
    fail_if_rejected,
)
from gradewood.operators import parsing, verdicts
from gradewood.operators.features import usable_rows
from gradewood.operators.importance import shuffled_accuracy, split_importance
from gradewood.operators.joins import join_lines
from gradewood.operators.metrics import with_rates
from gradewood.operators.profiling import exact_profile, profile_per_file
from gradewood.operators.sampling import preview, preview_per_file
from gradewood.operators.scoring import predict
from gradewood.schema import WINE, SampleSchema
from gradewood.session import create_local_df, run_together
from gradewood.sources.delimited import FILE_LINE_KEY, OBJECT_KEY
from gradewood.sources.mllib import load_mllib_forest, read_metadata
from gradewood.sources.model_store import load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Tables, write_tables

_FOLDER_METRICS_SCHEMA = (
    "model_id bigint, num_trees int, num_classes int, status string, n_rows bigint, "
    "n_rejected bigint, n_correct bigint"
)


def validate_model(
    spark: SparkSession,
    source: Source,
    model_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> Tables:
    """Evaluate a model on the valid lines of all files, quarantining invalid lines individually.

    Writes one row of `metrics`, the input's `profile`, `input_preview`, `prediction_preview` and
    `quarantine`. Rows with a grade unseen in training count as misclassified.
    """
    forest = load_forest(spark, model_path)
    schema = forest.schema
    with ScratchDir(spark) as scratch:
        parsed = parse_source(scratch, source, schema)
        rejected = parsing.rejected_lines(parsed, schema)
        if strict:
            fail_if_rejected(rejected, output_path)
        samples = parsing.valid_samples(parsed, schema)
        preview_df = preview(samples, FILE_LINE_KEY)
        line_counts = verdicts.aggregate_line_counts(
            predict(parsed, forest), schema.label
        )
        return write_tables(
            spark,
            output_path,
            quarantine=rejected,
            input_preview=preview_df,
            profile=partial(exact_profile, samples, schema.columns),
            prediction_preview=predict(preview_df, forest),
            metrics=with_rates(line_counts.drop("first_bad_line")),
        )


def validate_model_folders(
    spark: SparkSession,
    source: Source,
    model_paths: Mapping[int, str],
    output_path: str,
    *,
    schema: SampleSchema = WINE,
    strict: bool = False,
) -> Tables:
    """Like `validate_model`, for MLlib forests saved by other applications, keyed by `model_id`.

    The files are parsed once, and features are matched by position. A model directory without tree
    data gets the `status` "no_trees" and does not affect the other models.
    """
    with ScratchDir(spark) as scratch:
        parsed = parse_source(scratch, source, schema)
        rejected = parsing.rejected_lines(parsed, schema)
        if strict:
            fail_if_rejected(rejected, output_path)
        samples = parsing.valid_samples(parsed, schema)
        preview_df = scratch.keep(preview(samples, FILE_LINE_KEY))
        previews = [
            preview_df.limit(0).selectExpr("0L AS model_id", "*", "0 AS prediction")
        ]

        def evaluate_model(model_id: int, model_path: str) -> tuple:
            try:
                saved_forest = load_mllib_forest(spark, model_path, schema)
            except MissingTreesError:
                metadata = read_metadata(spark, model_path)
                return (
                    model_id,
                    metadata["numTrees"],
                    metadata["numClasses"],
                    "no_trees",
                )
            forest = Forest(
                saved_forest.uid, schema, saved_forest.params, saved_forest.nodes
            )
            scored_preview = predict(preview_df, forest).selectExpr(
                f"{model_id}L AS model_id", "*"
            )
            previews.append(scratch.keep(scored_preview))
            line_counts = verdicts.aggregate_line_counts(
                predict(parsed, forest), schema.label
            )
            counts = line_counts.select(*verdicts.COUNT_COLUMNS).first()
            return model_id, forest.num_trees, forest.num_classes, "validated", *counts

        metric_rows = run_together(
            spark, [partial(evaluate_model, *entry) for entry in model_paths.items()]
        )
        return write_tables(
            spark,
            output_path,
            quarantine=rejected,
            input_preview=preview_df,
            profile=partial(exact_profile, samples, schema.columns),
            prediction_preview=reduce(DataFrame.union, previews),
            metrics=with_rates(
                create_local_df(spark, metric_rows, _FOLDER_METRICS_SCHEMA)
            ),
        )


def compute_feature_importance(
    df: DataFrame, key: Sequence[str], model_path: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each feature's split importance and the model's accuracy when it is permuted."""
    spark = df.sparkSession
    forest = load_forest(spark, model_path)
    accuracies = shuffled_accuracy(usable_rows(df, forest.schema), key, forest, seed)
    return accuracies.join(
        split_importance(spark, forest), "feature_index", "left"
    ).select(
        get(lit(list(forest.schema.features)), "feature_index").alias("column_name"),
        coalesce("split_importance", lit(0.0)).alias("split_importance"),
        "n_rows",
        "accuracy",
        "shuffled_accuracy",
    )


def evaluate_files(
    spark: SparkSession, source: Source, model_path: str, output_path: str
) -> Tables:
    """Evaluate each file separately; an invalid line fails only the file that contains it.

    Writes `files`, with each file's status and its metrics or first invalid line, plus a `profile`
    and a prediction `preview` for every scored file.
    """
    forest = load_forest(spark, model_path)
    schema = forest.schema
    with ScratchDir(spark) as scratch:
        file_names, lines = open_source(scratch, source, csv_only=True)
        parsed = parse_and_materialize(scratch, lines, schema)
        line_counts = verdicts.aggregate_line_counts(
            predict(parsed, forest), schema.label, [OBJECT_KEY]
        )
        rejection_reason = when(~has_csv_suffix(OBJECT_KEY), verdicts.NOT_CSV)
        files = verdicts.judge_files(
            file_names, line_counts, OBJECT_KEY, rejection_reason
        ).select(
            OBJECT_KEY,
            "status",
            "first_bad_line",
            "n_rows",
            "n_correct",
            "accuracy",
            "micro_f1",
        )
        tables = write_tables(spark, output_path, files=files)

        scored_files = tables["files"].filter(verdicts.is_scored()).select(OBJECT_KEY)
        samples = join_lines(
            parsing.valid_samples(parsed, schema), scored_files, OBJECT_KEY, "left_semi"
        )
        detail_tables = write_tables(
            spark,
            output_path,
            profile=partial(profile_per_file, samples, schema.columns, OBJECT_KEY),
            preview=predict(preview_per_file(samples, OBJECT_KEY), forest),
        )
        return detail_tables | tables
