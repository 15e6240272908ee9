"""Plans for training, tuning and releasing forests. Models are written to `<output>/model`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.jobs import experiments, train, tune
from gradewood.jobs.release import release_model
from gradewood.operators.features import usable_rows
from gradewood.operators.training import train_forest
from gradewood.sources.catalog import SAMPLE_KEY, read_table, read_uploads
from gradewood.sources.scratch import temporary_location


def train_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a model on the training files, publish it and return a one-row summary."""
    output = output or temporary_location(spark)
    lines_df = read_table(spark, data_dir, "training_lines")
    return train.train_and_publish(
        spark, lines_df, f"{output}/model", output, seed=seed
    )["summary"]


def train_validate_test_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, publish, then score the validation and test files. Resumes an interrupted run."""
    output = output or temporary_location(spark)
    table_names = ("training_lines", "validation_lines", "test_lines")
    source_dfs = [read_table(spark, data_dir, name) for name in table_names]
    tables = release_model(
        spark, *source_dfs, f"{output}/model", output, seed=seed, resume=True
    )
    return tables["predictions"]


def publish_portable_model(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a forest to `model` and score the validation set with it and its MLlib export."""
    model = model or temporary_location(spark)
    return train.train_portable(
        *_read_labeled_tables(spark, data_dir), SAMPLE_KEY, model, seed=seed
    )


def retrain_with_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain on the training files and uploaded samples, then score the validation files."""
    output = output or temporary_location(spark)
    tables = train.retrain_on_pool(
        read_table(spark, data_dir, "training_lines"),
        *read_uploads(spark, data_dir),
        read_table(spark, data_dir, "validation_lines"),
        f"{output}/model",
        output,
        seed=seed,
    )
    return tables["predictions"]


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    params: ForestParams = ForestParams(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a forest on the usable training samples without oversampling; return its node table."""
    samples_df = usable_rows(read_table(spark, data_dir, "training_samples"))
    forest = train_forest(
        samples_df, SAMPLE_KEY, params=params, oversample=0, seed=seed
    )
    return forest.node_frame(spark).drop("raw_count", "impurity", "gain")


def tune_forest_on_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid search eight candidate forests, save the best and return all validation scores."""
    model_path = f"{output or temporary_location(spark)}/model"
    return tune.search_grid(
        *_read_labeled_tables(spark, data_dir), SAMPLE_KEY, model_path, seed=seed
    )


def deepen_forest_until_plateau(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Increase max depth until validation micro-F1 stops improving, and save the best forest."""
    model_path = f"{output or temporary_location(spark)}/model"
    training_df, validation_df = _read_labeled_tables(spark, data_dir)
    trials_df = tune.search_depth_with_early_stopping(
        training_df, validation_df, SAMPLE_KEY, model_path, seed=seed
    )
    return trials_df.select("max_depth", "n_rows", "n_correct", "micro_f1", "is_best")


def holdout_split_train_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a forest with a 20% holdout and score the usable samples in both splits."""
    output = output or temporary_location(spark)
    samples_df = read_table(spark, data_dir, "training_samples")
    return experiments.evaluate_on_holdout(samples_df, SAMPLE_KEY, output, seed=seed)[
        "predictions"
    ]


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run 3-fold cross-validation on usable training samples; return out-of-fold predictions."""
    output = output or temporary_location(spark)
    samples_df = read_table(spark, data_dir, "training_samples")
    return experiments.cross_validate(samples_df, SAMPLE_KEY, output, seed=seed)[
        "predictions"
    ]


def compare_oversampling(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the validation samples using forests trained with and without oversampling."""
    tables = experiments.evaluate_oversampling(
        *_read_labeled_tables(spark, data_dir),
        SAMPLE_KEY,
        output or temporary_location(spark),
        seed=seed,
    )
    return tables["predictions"]


def _read_labeled_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "training_samples"),
        read_table(spark, data_dir, "validation_samples"),
    )
