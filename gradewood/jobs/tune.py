"""Tune a forest's hyperparameters on a validation table, and publish the best model.

MLlib's tuners split their own input, which would leak copies of an oversampled row across the
split. Here the training rows are oversampled once, and validation rows are never used for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice, product, starmap

from pyspark.sql import DataFrame

from gradewood.forest import Forest, ForestParams
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.operators.features import usable_rows
from gradewood.operators.metrics import compare_forests
from gradewood.operators.training import TrainingSet
from gradewood.schema import WINE, SampleSchema
from gradewood.session import create_local_df, repartition_small_scan
from gradewood.sources.model_store import ModelStore

GRID_TREES = (20, 30)
GRID_DEPTHS = (5, 6)
GRID_IMPURITIES = ("gini", "entropy")
DEFAULT_GRID = tuple(
    starmap(ForestParams, product(GRID_TREES, GRID_DEPTHS, GRID_IMPURITIES))
)
DEFAULT_DEPTHS = (2, 4, 6, 8, 10)

_LEADERBOARD_SCHEMA = (
    "num_trees int, max_depth int, impurity string, n_fitted bigint, "
    "n_rows bigint, n_correct bigint, micro_f1 double, is_best boolean"
)


@dataclass(frozen=True)
class Trial:
    """A candidate model and its validation metrics."""

    forest: Forest
    n_rows: int
    n_correct: int
    micro_f1: float | None

    def preference(self) -> tuple:
        """Return a best-first sort key: most correct, then fewest trees, lowest depth and Gini."""
        params = self.forest.params
        return (
            -self.n_correct,
            params.num_trees,
            params.max_depth,
            params.impurity != "gini",
        )

    def gain_over(self, other: Trial) -> float:
        """Return the micro-F1 gain over `other`, computed from counts to round only once."""
        return (self.n_correct - other.n_correct) / max(self.n_rows, 1)


def search_grid(
    training: DataFrame,
    validation: DataFrame,
    key: Sequence[str],
    model: str,
    *,
    candidates: Sequence[ForestParams] = DEFAULT_GRID,
    seed: int = DEFAULT_SEED,
    schema: SampleSchema = WINE,
    parallelism: int = 4,
) -> DataFrame:
    """Fit every candidate and evaluate them all in a single pass over the validation data.

    Publishes the best model and returns the leaderboard.
    """
    with TrainingSet(
        usable_rows(training, schema), key, schema, seed=seed
    ) as train_set:
        forests = train_set.fit_all(candidates, parallelism)
    return _publish_best(_evaluate_candidates(forests, validation), train_set, model)


def search_depth_with_early_stopping(
    training: DataFrame,
    validation: DataFrame,
    key: Sequence[str],
    model: str,
    *,
    depths: Sequence[int] = DEFAULT_DEPTHS,
    min_gain: float = 0.01,
    params: ForestParams = ForestParams(),
    seed: int = DEFAULT_SEED,
    schema: SampleSchema = WINE,
) -> DataFrame:
    """Fit forests of increasing depth until a step improves micro-F1 by less than `min_gain`.

    Publishes the best of the evaluated models and returns the leaderboard.
    """
    with TrainingSet(
        usable_rows(training, schema), key, schema, seed=seed
    ) as train_set:
        forests = train_set.fit_in_turn(
            [replace(params, max_depth=depth) for depth in depths]
        )
        # Measuring a gain requires two forests, so the first two are evaluated together.
        trials = _evaluate_candidates(list(islice(forests, 2)), validation)
        for _ in depths[2:]:
            if trials[-1].gain_over(trials[-2]) < min_gain:
                break
            trials += _evaluate_candidates([next(forests)], validation)
    return _publish_best(trials, train_set, model)


def _evaluate_candidates(
    forests: Sequence[Forest], validation: DataFrame
) -> list[Trial]:
    samples = usable_rows(repartition_small_scan(validation), forests[0].schema)
    metrics = sorted(compare_forests(samples, forests).collect())
    return [
        Trial(forests[m.candidate], m.n_rows, m.n_correct, m.micro_f1) for m in metrics
    ]


def _publish_best(
    trials: Sequence[Trial], train_set: TrainingSet, model: str
) -> DataFrame:
    spark = train_set.rows.sparkSession
    best = min(trials, key=Trial.preference)
    ModelStore(spark, model).publish(
        best.forest,
        seed=train_set.seed,
        n_fitted=train_set.n_fitted,
        micro_f1=best.micro_f1,
    )
    leaderboard = []
    for trial in trials:
        params = trial.forest.params
        settings = (
            params.num_trees,
            params.max_depth,
            params.impurity,
            train_set.n_fitted,
        )
        metrics = trial.n_rows, trial.n_correct, trial.micro_f1
        leaderboard.append((*settings, *metrics, trial is best))
    return create_local_df(spark, leaderboard, _LEADERBOARD_SCHEMA)
