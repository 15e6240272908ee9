"""Retrain as labeled uploads accumulate, and hot-swap the model used by the scoring job.

`RetrainingJob` and `UploadScoring` are separate streams that share only a model store, so a long
training run never blocks scoring. The scoring job picks up a new model in its next micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED, uniform
from gradewood.jobs.inputs import parse_source
from gradewood.jobs.train import POOL_KEY
from gradewood.operators import parsing
from gradewood.operators.metrics import compare_forests
from gradewood.operators.training import train_forest
from gradewood.operators.uploads import parse_accepted_lines
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from gradewood.sources.model_store import ModelStore, load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Table
from gradewood.streaming.uploads import UploadStreamJob, UploadScoring

_ATTEMPTS_DDL = (
    "batch_id bigint, n_uploaded bigint, n_held_out bigint, "
    "incumbent_f1 double, challenger_f1 double, published boolean"
)


@dataclass(frozen=True)
class RetrainPolicy:
    """Thresholds for training a challenger model and promoting it over the published model.

    Retraining is due once the uploaded sample count has grown by both `min_new_samples` and the
    fraction `min_growth` since the last run. Geometric growth keeps the total training cost within
    a constant factor of the last run. The challenger is trained with `params`, which default to
    those of the published model. It is published unless its micro-F1 on the `holdout` fraction is
    more than `max_regression` below the incumbent's.
    """

    min_new_samples: int = 100
    min_growth: float = 0.5
    holdout: float = 0.2
    max_regression: float = 0.0
    params: ForestParams | None = None
    seed: int = DEFAULT_SEED

    def is_due(self, n_uploaded: int, n_at_last_fit: int) -> bool:
        threshold = max(self.min_new_samples, self.min_growth * n_at_last_fit)
        return n_uploaded - n_at_last_fit >= threshold

    def accepts(self, incumbent_f1: float | None, challenger_f1: float | None) -> bool:
        return (
            challenger_f1 is not None
            and challenger_f1 >= incumbent_f1 - self.max_regression
        )


class RetrainingJob(UploadStreamJob):
    """Accumulate valid uploaded samples in `pool` and retrain on them plus the base training data.

    `attempts` records each run, both models' scores and whether the challenger was published.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model: str,
        output: str,
        inbox: str | None = None,
        policy: RetrainPolicy = RetrainPolicy(),
    ) -> None:
        super().__init__(spark, data_dir, output, inbox)
        self._store = ModelStore(spark, model)
        self._policy = policy
        self.pool = Table(spark, f"{output}/pool")
        self.attempts = Table(spark, f"{output}/attempts", _ATTEMPTS_DDL)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(self.spark) as scratch:
            parsed_df = parse_accepted_lines(batch_df, self.lines_for(batch_df))
            valid_df = scratch.keep(parsing.valid_samples(parsed_df))
            self.pool.append(
                valid_df, batch_id, {"n_rows": self._pool_size() + valid_df.count()}
            )
        n_uploaded = self._pool_size()
        if self._policy.is_due(
            n_uploaded, self.attempts.head().properties.get("n_uploaded", 0)
        ):
            attempt = (
                batch_id,
                n_uploaded,
                *self._challenge(f"{self.output}#{batch_id}"),
            )
            attempt_df = create_local_df(self.spark, [attempt], _ATTEMPTS_DDL)
            self.attempts.append(attempt_df, batch_id, {"n_uploaded": n_uploaded})

    def _pool_size(self) -> int:
        return self.pool.head().properties.get("n_rows", 0)

    def _challenge(
        self, attempt_id: str
    ) -> tuple[int, float | None, float | None, bool]:
        """Train and evaluate a challenger, and publish it if the policy accepts it.

        If this attempt has already published a model, return its stored scores without retraining.
        """
        metadata = self._store.notes()
        policy = self._policy
        if metadata.get("attempt_id") == attempt_id:
            return (*metadata["scores"], True)
        with ScratchDir(self.spark) as scratch:
            base_df = parse_source(
                scratch, read_table(self.spark, self.data_dir, "training_lines")
            )
            samples_df = parsing.valid_samples(base_df).unionByName(
                self.pool.read(), allowMissingColumns=True
            )
            # The split is deterministic per key, so holdout rows never leak into any training run.
            is_holdout = uniform(POOL_KEY, policy.seed, "holdout") < policy.holdout
            incumbent = self._store.load()
            params = policy.params or incumbent.params
            challenger = train_forest(
                samples_df.filter(~is_holdout),
                POOL_KEY,
                params=params,
                seed=policy.seed,
            )
            forests = [incumbent, challenger]
            old_metrics, new_metrics = sorted(
                compare_forests(samples_df.filter(is_holdout), forests).collect()
            )
        scores = new_metrics.n_rows, old_metrics.micro_f1, new_metrics.micro_f1
        accepted = policy.accepts(old_metrics.micro_f1, new_metrics.micro_f1)
        if accepted:
            self._store.publish(
                challenger, seed=policy.seed, attempt_id=attempt_id, scores=scores
            )
        return (*scores, accepted)


def create_live_jobs(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str,
    inbox: str | None = None,
    policy: RetrainPolicy = RetrainPolicy(),
) -> tuple[UploadScoring, RetrainingJob]:
    """Create the scoring and retraining jobs, seeding an empty model store from the registry."""
    store = ModelStore(spark, model)
    if store.version() == 0:
        store.publish(load_forest(spark, data_dir))
    return (
        UploadScoring(spark, data_dir, model, f"{output}/scoring", inbox),
        RetrainingJob(spark, data_dir, model, f"{output}/retraining", inbox, policy),
    )
