"""Jobs that run over every model in a registry, loading one bounded group of models at a time."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewood.forest import ForestParams
from gradewood.operators.metrics import compare_forests
from gradewood.operators.uploads import evaluate_uploads_by_model
from gradewood.session import run_together
from gradewood.sources.model_store import ModelStore, restore_forest
from gradewood.sources.registry import ModelRegistry, RegisteredModel, model_at
from gradewood.sources.scratch import materialize

_MODEL_SUMMARY_SCHEMA = (
    "model_id bigint, num_trees int, num_features int, num_classes int, max_depth int, "
    "impurity string, n_nodes bigint, n_leaves bigint, depth int"
)


def rank_models(samples: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Return each model's metrics on usable samples and its 1-based rank in `place`.

    Ties are broken in favour of the older model.
    """

    def evaluate_group(group: Sequence[RegisteredModel]) -> DataFrame:
        forests = list(registry.load(group).values())
        metadata = {
            "model_id": lit([model.model_id for model in group]).cast("array<bigint>"),
            "num_trees": lit([forest.num_trees for forest in forests]),
            "saved_at": lit([model.saved_at_micros for model in group]),
        }
        metadata_cols = (
            values[col("candidate")].alias(name) for name, values in metadata.items()
        )
        metrics = compare_forests(samples, forests)
        return materialize(
            metrics.select(*metadata_cols, "n_rows", "n_correct", "micro_f1")
        )

    # The unpartitioned window is safe: it processes only one row per model.
    rank = row_number().over(Window.orderBy(desc("n_correct"), "saved_at", "model_id"))
    metrics = reduce(DataFrame.union, map(evaluate_group, registry.groups()))
    return metrics.withColumn("place", rank).drop("saved_at")


def evaluate_point_in_time(
    uploads: DataFrame, lines: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Score each valid upload with the model that was current when it was received.

    Each model group scores the uploads in its own time range. Groups with no uploads are not
    loaded, except for the last one.
    """
    results = []
    for group, next_group in pairwise(chain(registry.groups(), [None])):
        group_uploads = uploads
        if next_group:
            is_later = unix_micros("received_at") >= next_group[0].saved_at_micros
            group_uploads = uploads.where(~is_later)
            uploads = uploads.where(is_later)
            if group_uploads.isEmpty():
                continue
        evaluated = evaluate_uploads_by_model(
            group_uploads, lines, registry.load(group), model_at(group, "received_at")
        )
        results.append(materialize(evaluated) if next_group else evaluated)
    return reduce(DataFrame.union, results)


def copy_models(registry: ModelRegistry, output: str) -> DataFrame:
    """Publish each model to `<output>/<model_id>` and return a summary of the reloaded copies.

    Spark copies the trees, and each copy is validated and summarized in an executor task.
    """
    spark = registry.nodes.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_MODEL_SUMMARY_SCHEMA))

    def copy_model(model: RegisteredModel) -> DataFrame:
        store = ModelStore(spark, f"{output}/{model.model_id}")
        store.publish_nodes(
            model.metadata["uid"],
            registry.schema,
            ForestParams.from_mllib(model.metadata),
            registry.nodes.where(col("model_id") == model.model_id),
        )
        metadata, nodes = store.open()
        model_id = lit(model.model_id).cast("bigint")
        return nodes.withColumns(
            {"model_id": model_id, "about": lit(json.dumps(metadata))}
        )

    def summarize_model(nodes: pa.Table) -> pa.Table:
        forest = restore_forest(json.loads(nodes["about"][0].as_py()), nodes)
        summary = (
            nodes["model_id"][0].as_py(),
            *(forest.num_trees, forest.num_features, forest.num_classes),
            *(forest.params.max_depth, forest.params.impurity),
            *(len(forest.nodes), forest.num_leaves, forest.depth),
        )
        return pa.table([[value] for value in summary], schema=schema)

    def copy_group(group: Sequence[RegisteredModel]) -> DataFrame:
        copies = run_together(
            spark, [partial(copy_model, model) for model in group], parallelism=8
        )
        by_model = reduce(DataFrame.union, copies).groupBy("model_id")
        return materialize(
            by_model.applyInArrow(summarize_model, _MODEL_SUMMARY_SCHEMA)
        )

    (current_model,) = registry.latest()
    summaries = reduce(DataFrame.union, map(copy_group, registry.groups()))
    return summaries.withColumn("is_current", col("model_id") == current_model.model_id)
