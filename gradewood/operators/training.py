"""Train reproducible random forests with MLlib: the same rows and seed give the same trees."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when

from gradewood.errors import NoTrainingDataError, RejectedDataError
from gradewood.forest import Forest, ForestParams, collect_nodes
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.functions.values import is_usable, quoted
from gradewood.operators.features import feature_vector, unusable_rows
from gradewood.operators.levels import HISTOGRAM_MB, fits_level_wise, truncate_forest
from gradewood.operators.sampling import (
    DEFAULT_FRACTION,
    ExactSample,
    draw_exact_sample,
)
from gradewood.schema import WINE, SampleSchema
from gradewood.session import cache_capacity, run_together
from gradewood.sources.mllib import read_mllib_nodes
from gradewood.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

MIN_ROWS_PER_PARTITION = 8_000
MAX_ROWS_PER_PARTITION = 1_000_000
# Beyond this depth, caching node IDs is faster than traversing from the root at each level.
MAX_DEPTH_WITHOUT_NODE_CACHE = 6
# Approximate JVM object header overhead per row when caching node IDs, in bytes.
CACHED_ROW_OVERHEAD = 150
# Grades are used directly as MLlib class indices if none exceeds this value.
MAX_DIRECT_LABEL = 15
# Node limit for forests trained speculatively. Allows thirty full trees of depth 10.
MAX_NODES_AHEAD = 65_536


class TrainingSet:
    """Training data that is oversampled, validated and cached once for reuse across fits.

    Use it as a context manager to release the cache. `key` must be unique in `samples`.
    `oversample` is the exact fraction of rows to duplicate, regardless of grade. `rows` is the
    oversampled training data and `n_fitted` is its row count. Like the seed, the number of
    `partitions` affects the trees; by default it depends only on the row count.
    """

    def __init__(
        self,
        samples: DataFrame,
        key: Sequence[str],
        schema: SampleSchema = WINE,
        oversample: float = DEFAULT_FRACTION,
        seed: int = DEFAULT_SEED,
        partitions: int | None = None,
    ) -> None:
        if schema.label is None:
            raise ValueError("a forest cannot be fitted without a label")
        exact_sample = draw_exact_sample(samples, key, oversample, seed)
        if exact_sample.n_rows == 0:
            raise NoTrainingDataError("there is no usable row to fit on")
        self.schema = schema
        self.seed = seed
        self.rows = exact_sample.oversample()
        self.n_fitted = exact_sample.n_rows + exact_sample.n_drawn
        self.partitions = partitions or get_partition_count(self.n_fitted)
        self._samples = self._lay_out(
            exact_sample, [quoted(name) for name in key]
        ).persist()
        self._instances = replace(
            exact_sample, rows=self._samples, is_drawn=col("is_drawn")
        ).oversample()
        try:
            self.grades = self._checked_grades()
        except BaseException:
            self._samples.unpersist()
            raise

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self._samples.unpersist()

    def fit(self, params: ForestParams = ForestParams()) -> Forest:
        """Train a forest. Safe to call concurrently from multiple threads.

        MLlib's histograms have an entry for every class up to the highest, so one outlier grade of
        99 would make them all ten times larger. In that case grades are encoded as contiguous
        class indices, and the class counts are mapped back to grades after training.
        """
        params.check_size(self.n_fitted)
        log.info("fitting %s on %d rows", params, self.n_fitted)
        spark = self._instances.sparkSession
        grades = self._class_grades()
        class_index = array_position(lit(grades), col("grade")) - 1.0
        # With the class count in the metadata, MLlib skips a pass to infer it.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(grades))}
        }
        train_df = self._instances.select(
            class_index.alias("label", metadata=label_metadata), "features"
        )
        model = RandomForestClassifier(
            seed=self.seed,
            cacheNodeIds=self._remembers_nodes(params),
            maxMemoryInMB=HISTOGRAM_MB,
            **params.to_mllib(),
        ).fit(train_df)

        grade_counts_sql = ", ".join(
            f"class_counts[{grades.index(grade)}]" if grade in grades else "0D"
            for grade in range(grades[-1] + 1)
        )
        with ScratchDir(spark) as scratch:
            model_path = scratch.new_location()
            model.save(model_path)
            nodes = read_mllib_nodes(spark, model_path)
            nodes = collect_nodes(
                nodes.withColumn("class_counts", expr(f"array({grade_counts_sql})"))
            )
        forest = Forest(model.uid, self.schema, params, nodes)
        forest.mllib_model = model if grades[-1] <= MAX_DIRECT_LABEL else None
        return forest

    def fit_all(
        self, candidates: Sequence[ForestParams], parallelism: int = 4
    ) -> list[Forest]:
        """Train a forest for each candidate in parallel, with the same results as `fit`.

        Tree levels shared by several candidates are trained only once.
        """
        source_params = [self._grown_with(params, candidates) for params in candidates]
        fit_tasks = {source: partial(self.fit, source) for source in source_params}
        forests = dict(
            zip(
                fit_tasks,
                run_together(self.rows.sparkSession, fit_tasks.values(), parallelism),
            )
        )
        return [
            truncate_forest(forests[source], params.max_depth)
            for params, source in zip(candidates, source_params)
        ]

    def fit_in_turn(self, candidates: Sequence[ForestParams]) -> Iterator[Forest]:
        """Lazily yield the same forest as `fit` for each candidate, allowing early stopping.

        MLlib has no warm start, so each deeper forest would be trained from scratch. Instead, a
        fit extends to the depth of later candidates within `MAX_NODES_AHEAD` and is truncated.
        """
        small_candidates = [
            p for p in candidates if p.most_nodes(self.n_fitted) <= MAX_NODES_AHEAD
        ]
        cached_fit = cache(self.fit)
        for params in candidates:
            yield truncate_forest(
                cached_fit(self._grown_with(params, small_candidates)), params.max_depth
            )

    def _grown_with(
        self, params: ForestParams, candidates: Sequence[ForestParams]
    ) -> ForestParams:
        """Return a deeper candidate whose forest can be truncated to `params`, or else `params`."""
        dimensions = len(self.schema.features), max(2, len(self._class_grades()))
        for candidate in sorted(candidates, key=lambda p: p.max_depth):
            same_except_depth = (
                replace(params, max_depth=candidate.max_depth) == candidate
            )
            if (
                same_except_depth
                and candidate.max_depth > params.max_depth
                and fits_level_wise(params, *dimensions)
            ):
                params = candidate
        return params

    def _remembers_nodes(self, params: ForestParams) -> bool:
        """Return whether to enable MLlib's `cacheNodeIds`, which does not affect the trees.

        When enabled, MLlib caches three levels of node IDs alongside each row's bins and bootstrap
        counts. If that exceeds memory, every level spills to disk and tree traversal is faster.
        """
        if params.max_depth <= MAX_DEPTH_WITHOUT_NODE_CACHE:
            return False
        row_bytes = CACHED_ROW_OVERHEAD + 4 * (
            len(self.schema.features) + 4 * params.num_trees
        )
        return self.n_fitted * row_bytes <= cache_capacity(self.rows.sparkSession)

    def _class_grades(self) -> list[int]:
        """Return the grade for each MLlib class index."""
        max_grade = self.grades[-1]
        return (
            list(range(max_grade + 1)) if max_grade <= MAX_DIRECT_LABEL else self.grades
        )

    def _lay_out(self, exact_sample: ExactSample, key: Sequence[str]) -> DataFrame:
        """Partition and sort the samples deterministically. Unusable samples get a null grade.

        MLlib bootstraps by partition and row position, so a seed alone is not reproducible.
        An oversampled copy directly follows its original, so it needs no shuffle, sort or cache.
        Feature vectors are built here because every fit reads them three times.
        """
        usable = is_usable(self.schema)
        grade = when(usable, col(quoted(self.schema.label)).try_cast("int"))
        vector = when(usable, array_to_vector(feature_vector(self.schema)))
        return (
            exact_sample.rows.repartition(self.partitions, *key)
            .sortWithinPartitions(*key)
            .select(
                grade.alias("grade"),
                vector.alias("features"),
                exact_sample.is_drawn.alias("is_drawn"),
            )
        )

    def _checked_grades(self) -> list[int]:
        """Validate the samples and return their distinct grades (at most 100). Fills the cache."""
        grade_counts = dict(self._samples.groupBy("grade").count().collect())
        if None in grade_counts:
            n_unusable = unusable_rows(
                self.rows.filter("copy_no = 0"), self.schema
            ).count()
            raise RejectedDataError(
                f"{n_unusable} training rows lack a feature or a grade"
            )
        return sorted(grade_counts)


def get_partition_count(n_rows: int) -> int:
    """Return the training partition count, ignoring cluster size to keep the trees reproducible.

    Each partition shuffles its own histograms at every level, so the count grows with the square
    root of the row count until partitions reach `MAX_ROWS_PER_PARTITION`.
    """
    target_partitions = max(1.0, math.sqrt(n_rows / MIN_ROWS_PER_PARTITION))
    return max(
        2 ** math.ceil(math.log2(target_partitions)),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
    )


def train_forest(
    samples: DataFrame,
    key: Sequence[str],
    schema: SampleSchema = WINE,
    params: ForestParams = ForestParams(),
    oversample: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Oversample usable samples and fit one forest on them."""
    with TrainingSet(samples, key, schema, oversample, seed) as training_set:
        return training_set.fit(params)
