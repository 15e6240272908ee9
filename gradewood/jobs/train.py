"""Train a forest on labelled files or on a typed table, and publish it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.functions.values import quoted
from gradewood.jobs.inputs import Source, parse_source, fail_if_rejected
from gradewood.jobs.reports import write_predictions
from gradewood.operators import parsing
from gradewood.operators.features import unusable_rows, usable_rows
from gradewood.operators.metrics import with_rates
from gradewood.operators.profiling import exact_profile
from gradewood.operators.sampling import DEFAULT_FRACTION, preview
from gradewood.operators.scoring import predict
from gradewood.operators.training import TrainingSet, train_forest
from gradewood.operators.uploads import UPLOAD_ID, parse_accepted_lines
from gradewood.operators.verdicts import aggregate_line_counts
from gradewood.schema import WINE, SampleSchema
from gradewood.session import run_together
from gradewood.sources.delimited import FILE_LINE_KEY
from gradewood.sources.model_store import ModelStore
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Tables, write_tables

# In the union of training-file and uploaded lines, each line has either an upload id or an object
# key.
POOL_KEY = (UPLOAD_ID, *FILE_LINE_KEY)


def train_and_publish(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    oversample: float = DEFAULT_FRACTION,
    schema: SampleSchema = WINE,
    strict: bool = False,
    partitions: int | None = None,
    notes: Mapping[str, Any] | None = None,
) -> Tables:
    """Validate labelled files, oversample them, fit a forest and publish it to `model`.

    Writes `quarantine`, a `preview` and a `profile` of the oversampled rows, and a one-row
    `summary` of the reloaded model. The previous model stays published until the new one is
    complete. `notes` are published with it as metadata.
    """
    store = ModelStore(spark, model)
    with ScratchDir(spark) as scratch:
        parsed = parse_source(scratch, source, schema)
        rejected = parsing.rejected_lines(parsed, schema)
        if strict:
            fail_if_rejected(rejected, output)

        samples = parsing.valid_samples(parsed, schema)
        with TrainingSet(
            samples, FILE_LINE_KEY, schema, oversample, seed, partitions
        ) as train_set:
            write_reports = partial(
                write_tables,
                spark,
                output,
                quarantine=rejected,
                preview=preview(train_set.rows.drop("copy_no"), FILE_LINE_KEY),
                profile=partial(exact_profile, train_set.rows, schema.columns),
            )
            forest, tables = run_together(
                spark, [partial(train_set.fit, params), write_reports]
            )
        metadata = {
            "seed": seed,
            "partitions": train_set.partitions,
            "n_fitted": train_set.n_fitted,
        }
        store.publish(forest, **metadata, **(notes or {}))

        published = store.load()
        summary = with_rates(
            aggregate_line_counts(predict(parsed, published), schema.label)
        ).select(
            col("n_rows").alias("n_valid"),
            "n_rejected",
            lit(train_set.n_fitted).cast("bigint").alias("n_fitted"),
            lit(published.num_trees).alias("num_trees"),
            lit(published.num_features).alias("num_features"),
            lit(published.num_classes).alias("num_classes"),
            lit(published.depth).alias("depth"),
            "accuracy",
        )
        return tables | write_tables(spark, output, summary=summary)


def retrain_on_pool(
    training_source: Source,
    uploads: DataFrame,
    lines: DataFrame,
    validation_source: Source,
    model: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
) -> Tables:
    """Fit a model on the training files and all valid uploaded lines, then publish and evaluate it.

    Writes `predictions` and `metrics` for the validation files, and a `quarantine` covering both
    the combined training data and the validation files.
    """
    spark = lines.sparkSession
    with ScratchDir(spark) as scratch:
        parsed_uploads = parsing.drop_valid_text(
            parse_accepted_lines(uploads, lines, schema)
        )
        training_lines, upload_lines, validation_lines = run_together(
            spark,
            [
                partial(parse_source, scratch, training_source, schema),
                partial(scratch.keep, parsed_uploads),
                partial(parse_source, scratch, validation_source, schema),
            ],
        )
        training_pool = training_lines.unionByName(
            upload_lines, allowMissingColumns=True
        )
        samples = parsing.valid_samples(training_pool, schema)
        with TrainingSet(samples, POOL_KEY, schema, seed=seed) as train_set:
            forest = train_set.fit(params)
        ModelStore(spark, model).publish(forest, seed=seed, n_fitted=train_set.n_fitted)

        predictions = predict(
            parsing.valid_samples(validation_lines, schema), forest
        ).select(
            *FILE_LINE_KEY,
            quoted(schema.label),
            "prediction",
            lit(train_set.n_fitted).cast("bigint").alias("n_fitted"),
        )
        all_lines = training_pool.withColumn("dataset", lit("training")).unionByName(
            validation_lines.withColumn("dataset", lit("validation")),
            allowMissingColumns=True,
        )
        rejected = parsing.rejected_lines(all_lines, schema)
        return write_predictions(predictions, schema.label, output, quarantine=rejected)


def train_on_table(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    model: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    oversample: float = DEFAULT_FRACTION,
) -> Tables:
    """Train on any numeric table with a unique key, and publish the model with its feature order.

    Writes the stored model's `predictions` and `metrics` for the usable rows, and `quarantine`.
    """
    schema = SampleSchema(features, label)
    samples = usable_rows(df, schema)
    store = ModelStore(df.sparkSession, model)
    store.publish(
        train_forest(samples, key, schema, params, oversample, seed), seed=seed
    )
    predictions = predict(samples, store.load()).select(
        *map(quoted, (*key, label)), "prediction"
    )
    return write_predictions(
        predictions, label, output, quarantine=unusable_rows(df, schema)
    )


def train_portable(
    training: DataFrame,
    validation: DataFrame,
    key: Sequence[str],
    model: str,
    *,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
) -> DataFrame:
    """Train and publish a model, then score the usable validation rows in two ways.

    `prediction` comes from the model as loaded by the scoring jobs, and `portable_prediction` from
    the published folder as loaded by plain Spark MLlib.
    """
    store = ModelStore(training.sparkSession, model)
    forest = train_forest(usable_rows(training, schema), key, schema, params, seed=seed)
    store.publish(forest, seed=seed)

    mllib_model = RandomForestClassificationModel.load(store.portable_folder())
    mllib_model.setPredictionCol("portable_prediction")
    assembler = VectorAssembler(inputCols=list(schema.features), outputCol="features")
    scored = mllib_model.transform(assembler.transform(usable_rows(validation, schema)))
    return predict(scored, store.load()).select(
        *map(quoted, (*key, schema.label)),
        "prediction",
        col("portable_prediction").cast("int"),
    )
