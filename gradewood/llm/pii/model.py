"""Gradient-boosted span classifier, trained with MLlib and applied as a column expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    desc,
    exists,
    expr,
    from_json,
    inline,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gradewood.errors import NoTrainingDataError
from gradewood.llm.documents import text_or_empty
from gradewood.llm.pii.candidates import find_pii_candidates
from gradewood.llm.spans import empty_spans, span
from gradewood.sources.filesystem import escape_glob
from gradewood.sources.scratch import ScratchDir

_NODE_TYPE = (
    "struct<feature: int, threshold: double, left: int, right: int, value: double>"
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `max_examples` caps training texts; `precision` is the calibration target."""

    num_trees: int = 10
    max_depth: int = 5
    step_size: float = 0.3
    precision: float = 0.97
    max_examples: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble with a margin threshold per PII kind.

    Each tree is a list of nodes in which leaves point to themselves.
    """

    trees: list[list[dict]]
    depth: int
    thresholds: dict[str, float]

    def margin(self, features: Column) -> Column:
        """Sum the tree predictions for a feature array. Higher margins are more likely PII."""

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = features[node["feature"]] <= node["threshold"]
                return tree[when(goes_left, node["left"]).otherwise(node["right"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "value"
            ]

        trees = from_json(lit(json.dumps(self.trees)), f"array<array<{_NODE_TYPE}>>")
        return aggregate(trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree))

    def selects(self, candidate: Column) -> Column:
        """Return whether a candidate meets its kind's threshold, or null if the kind has none."""
        thresholds = from_json(lit(json.dumps(self.thresholds)), "map<string, double>")
        return self.margin(candidate["features"]) >= thresholds[candidate["kind"]]


def fit_span_model(
    annotated: DataFrame, params: BoostingParams = BoostingParams()
) -> SpanModel:
    """Train on `text` and its gold `spans`, and calibrate on an uncapped one-third holdout.

    Each kind's threshold maximizes holdout recall at the target precision. A kind that cannot reach
    the target gets no threshold, so only its `certain` spans are redacted. Null `spans` are treated
    as empty, and rows are deduplicated.
    """
    gold = coalesce("spans", empty_spans()).alias("gold")
    texts = annotated.select(text_or_empty().alias("text"), gold)
    texts = texts.distinct().withColumn("held_out", pmod(F.hash("text"), 3) == 0)
    train_sample = (
        texts.filter("NOT held_out")
        .orderBy(xxhash64("text"))
        .limit(params.max_examples)
    )
    selected_texts = texts.filter("held_out").union(train_sample)
    candidates = selected_texts.select(
        "held_out", "gold", inline(find_pii_candidates(col("text")))
    )
    label = exists("gold", _is_exact_match).cast("double").alias("label")
    with ScratchDir(annotated.sparkSession) as scratch:
        examples = candidates.filter("NOT certain").select(
            "held_out", "kind", "features", label
        )
        examples = scratch.keep(examples.groupBy(*examples.columns).count())
        trees = _fit_boosted_trees(examples.filter("NOT held_out"), params, scratch)
        margin = SpanModel(trees, params.max_depth, {}).margin(col("features"))
        scored_holdout = examples.filter("held_out").withColumn("margin", margin)
        return SpanModel(
            trees,
            params.max_depth,
            _calibrate_thresholds(scored_holdout, params.precision),
        )


def _is_exact_match(gold: Column) -> Column:
    """Check for an exact span match, so the model does not learn to include adjacent text."""
    return span(gold["kind"], gold["start"], gold["end"]) == struct(
        "kind", "start", "end"
    )


def _fit_boosted_trees(
    examples: DataFrame, params: BoostingParams, scratch: ScratchDir
) -> list[list[dict]]:
    """Fit on distinct examples weighted by `count`. Low-cardinality features keep this set small."""
    if examples.isEmpty():
        raise NoTrainingDataError(
            "the annotated texts hold no doubtful span to learn from"
        )
    instances = (
        examples.coalesce(1)
        .sortWithinPartitions("features", "label")
        .select(array_to_vector("features").alias("features"), "label", "count")
    )
    model = GBTClassifier(
        maxIter=params.num_trees,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        seed=params.seed,
        weightCol="count",
        checkpointInterval=-1,
    ).fit(instances)
    model_path = scratch.new_location()
    model.save(model_path)
    nodes = examples.sparkSession.read.parquet(
        escape_glob(f"{model_path}/data")
    ).collect()
    weights = model.treeWeights
    trees: list[list[dict]] = [[] for _ in weights]
    for tree_id, node in sorted(nodes, key=lambda row: row.nodeData.id):
        is_leaf = node.leftChild < 0
        trees[tree_id].append(
            {
                "feature": 0 if is_leaf else node.split.featureIndex,
                "threshold": (
                    0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0]
                ),
                "left": node.id if is_leaf else node.leftChild,
                "right": node.id if is_leaf else node.rightChild,
                "value": weights[tree_id] * node.prediction,
            }
        )
    return trees


def _calibrate_thresholds(
    scored_holdout: DataFrame, target_precision: float
) -> dict[str, float]:
    """Return each kind's threshold, midway between the last accepted and first rejected margins."""
    margin_window = Window.partitionBy("kind").orderBy(desc("margin"))
    next_margin = coalesce(
        lead("margin").over(margin_window), least("margin", lit(0.0))
    )
    candidate_thresholds = (
        scored_holdout.groupBy("kind", "margin")
        .agg(expr("sum(label * count)").alias("right"), F.sum("count").alias("all"))
        .select(
            "kind",
            F.sum("right").over(margin_window).alias("found"),
            F.sum("all").over(margin_window).alias("selected"),
            ((col("margin") + next_margin) / 2).alias("threshold"),
        )
        .filter(col("found") >= target_precision * col("selected"))
    )
    best_threshold = F.max(struct("found", "threshold"))["threshold"]
    return dict(candidate_thresholds.groupBy("kind").agg(best_threshold).collect())
