"""Registry of saved models, backed by the `forest_models` and `forest_nodes` tables."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow.compute as pc
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import col, desc, expr

from gradewood.errors import ModelError
from gradewood.forest import Forest, collect_nodes
from gradewood.schema import WINE, SampleSchema
from gradewood.sources.catalog import read_table

# Limits for each group of models loaded and sent to executors. Oversized models get their own group.
NODES_PER_GROUP = 500_000
MODELS_PER_GROUP = 64


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry, which supersedes the previous model as of `saved_at_micros`."""

    model_id: int
    saved_at_micros: int
    metadata: dict[str, Any]


class ModelRegistry:
    """Model history ordered by save time, then model ID. The latest model is the current one."""

    def __init__(
        self, spark: SparkSession, data_dir: str, schema: SampleSchema = WINE
    ) -> None:
        self.schema = schema
        self.nodes = read_table(spark, data_dir, "forest_nodes")
        self._data_dir = data_dir
        self._models = read_table(spark, data_dir, "forest_models").selectExpr(
            "model_id", "unix_micros(saved_at) AS micros", "metadata_json"
        )

    def latest(self, count: int = 1) -> list[RegisteredModel]:
        """Return the latest `count` models in chronological order."""
        rows = (
            self._models.orderBy(desc("micros"), desc("model_id"))
            .limit(count)
            .collect()
        )
        return self._registrations(rows[::-1])

    def groups(self) -> Iterator[list[RegisteredModel]]:
        """Yield all models in chronological order, in groups small enough to load together."""
        model_sizes_df = self._models.join(
            self.nodes.groupBy("model_id").count(), "model_id", "left"
        )
        group, n_nodes = [], 0
        for row in (
            model_sizes_df.fillna(0).orderBy("micros", "model_id").toLocalIterator()
        ):
            is_full = (
                n_nodes + row["count"] > NODES_PER_GROUP
                or len(group) >= MODELS_PER_GROUP
            )
            if group and is_full:
                yield self._registrations(group)
                group, n_nodes = [], 0
            group.append(row)
            n_nodes += row["count"]
        yield self._registrations(group)

    def load(self, models: Sequence[RegisteredModel]) -> dict[int, Forest]:
        """Load the forests for `models`, keyed by model ID and preserving input order."""
        model_filter = col("model_id").isin([model.model_id for model in models])
        nodes = collect_nodes(self.nodes.filter(model_filter))
        return {
            model.model_id: Forest.from_mllib(
                model.metadata,
                nodes.filter(pc.field("model_id") == model.model_id),
                self.schema,
            )
            for model in models
        }

    def load_current(self) -> Forest:
        """Load the most recently saved forest."""
        (forest,) = self.load(self.latest()).values()
        return forest

    def _registrations(self, rows: Sequence[Row]) -> list[RegisteredModel]:
        if not rows:
            raise ModelError(f"there is no model at {self._data_dir}")
        return [
            RegisteredModel(r.model_id, r.micros, json.loads(r.metadata_json))
            for r in rows
        ]


def model_at(models: Sequence[RegisteredModel], timestamp_col: str) -> Column:
    """Return the ID of the latest model in `models` as of `timestamp_col`, or null if none.

    A model group is small enough for a single CASE expression, which avoids an as-of join.
    """
    when_clauses = " ".join(
        f"WHEN unix_micros({timestamp_col}) >= {model.saved_at_micros}L THEN {model.model_id}L"
        for model in reversed(models)
    )
    return expr(f"CASE {when_clauses} END")
