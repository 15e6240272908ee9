"""Estimate how well a training configuration generalizes to unseen data. No model is published.

Data is always split before oversampling to prevent duplicates from leaking into the holdout set.
Each job writes `predictions` and `metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED, assign_fold, uniform
from gradewood.functions.values import quoted
from gradewood.jobs.reports import write_predictions
from gradewood.operators.features import usable_rows
from gradewood.operators.metrics import score_summary, with_rates
from gradewood.operators.sampling import DEFAULT_FRACTION
from gradewood.operators.scoring import predict, predict_by_model, prediction
from gradewood.operators.training import train_forest
from gradewood.schema import WINE, SampleSchema
from gradewood.session import run_together, repartition_small_scan
from gradewood.sources.tables import Tables, write_tables


def evaluate_on_holdout(
    df: DataFrame,
    key: Sequence[str],
    output_path: str,
    *,
    holdout: float = 0.2,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
) -> Tables:
    """Hold out a random fraction of rows, train on the rest and score every usable row.

    `metrics` has one row for the `held_out` set and one for the training set; the gap between them
    measures overfitting.
    """
    is_held_out = uniform(key, seed, "holdout") < holdout
    samples = usable_rows(df, schema).withColumn("held_out", is_held_out)
    forest = train_forest(
        samples.filter(~col("held_out")), key, schema, params, seed=seed
    )
    predictions = predict(repartition_small_scan(samples), forest).select(
        *map(quoted, (*key, schema.label)), "held_out", "prediction"
    )
    return write_predictions(predictions, schema.label, output_path, by=["held_out"])


def cross_validate(
    df: DataFrame,
    key: Sequence[str],
    output_path: str,
    *,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
    parallelism: int = 3,
) -> Tables:
    """Run k-fold cross-validation, producing an out-of-fold prediction for every usable row.

    `metrics` has one row per fold, plus a row with a null `fold` that aggregates all folds.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    spark = df.sparkSession
    samples = usable_rows(df, schema).withColumn("fold", assign_fold(key, folds, seed))
    fit = partial(train_forest, key=key, schema=schema, params=params, seed=seed)
    fit_tasks = [
        partial(fit, samples.filter(col("fold") != fold)) for fold in range(folds)
    ]
    forests = dict(enumerate(run_together(spark, fit_tasks, parallelism)))

    predictions = predict_by_model(
        repartition_small_scan(samples), forests, "fold"
    ).select(*map(quoted, (*key, schema.label)), "fold", "prediction")
    tables = write_tables(spark, output_path, predictions=predictions)
    counts = (
        score_summary(tables["predictions"], schema.label, ["fold"])
        .rollup("fold")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
    )
    return tables | write_tables(spark, output_path, metrics=with_rates(counts))


def evaluate_oversampling(
    training_df: DataFrame,
    validation_df: DataFrame,
    key: Sequence[str],
    output_path: str,
    *,
    oversample: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
) -> Tables:
    """Train forests with and without oversampling and evaluate both on the same validation set."""
    spark = training_df.sparkSession
    fit = partial(
        train_forest, usable_rows(training_df, schema), key, schema, params, seed=seed
    )
    baseline_forest, oversampled_forest = run_together(
        spark, [partial(fit, 0.0), partial(fit, oversample)]
    )

    label_col = quoted(schema.label)
    predictions = usable_rows(repartition_small_scan(validation_df), schema).select(
        *map(quoted, key),
        label_col,
        prediction(baseline_forest).alias("plain_prediction"),
        prediction(oversampled_forest).alias("oversampled_prediction"),
    )
    tables = write_tables(spark, output_path, predictions=predictions)
    predictions_by_model = (
        tables["predictions"]
        .withColumnsRenamed(
            {"plain_prediction": "plain", "oversampled_prediction": "oversampled"}
        )
        .unpivot(label_col, ["plain", "oversampled"], "model", "prediction")
    )
    metrics = score_summary(predictions_by_model, schema.label, ["model"])
    return tables | write_tables(spark, output_path, metrics=metrics)
