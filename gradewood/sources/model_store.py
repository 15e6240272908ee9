"""Publish and load versioned random forest models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gradewood.errors import MissingTreesError, ModelError
from gradewood.forest import NODE_COLUMNS, Forest, ForestParams, collect_nodes
from gradewood.schema import SampleSchema
from gradewood.sources.filesystem import Location
from gradewood.sources.mllib import load_mllib_forest, save_mllib_forest
from gradewood.sources.registry import ModelRegistry
from gradewood.sources.tables import Table


class ModelStore:
    """Versioned storage for the model published at a location.

    Trees, parameters, feature order and an MLlib export are published in one atomic commit.
    Readers see either the old model or the new one, and an interrupted publish leaves the
    current model unchanged.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location)

    def publish(self, forest: Forest, **notes: Any) -> None:
        """Atomically replace the model, storing `notes` (e.g. evaluation results) with it."""
        spark = self.table.spark
        export_name = f"mllib-{uuid.uuid4().hex[:12]}"
        save_mllib_forest(spark, forest, f"{self.table.location}/{export_name}")
        nodes_df = forest.node_frame(spark).coalesce(1)
        self.publish_nodes(
            forest.uid,
            forest.schema,
            forest.params,
            nodes_df,
            portable=export_name,
            notes=notes,
        )

    def publish_nodes(
        self,
        uid: str,
        schema: SampleSchema,
        params: ForestParams,
        nodes_df: DataFrame,
        **extra_metadata: Any,
    ) -> None:
        """Replace the model with a node DataFrame, without collecting it to the driver."""
        metadata = {"uid": uid, "schema": asdict(schema), "params": asdict(params)}
        self.table.replace(nodes_df.select(*NODE_COLUMNS), metadata | extra_metadata)

    def portable_folder(self) -> str:
        """Return the current MLlib export path, for `RandomForestClassificationModel.load`."""
        export_name = self.table.head().properties.get("portable")
        if export_name is None:
            raise ModelError(
                f"there is no model in MLlib's format at {self.table.location}"
            )
        return f"{self.table.location}/{export_name}"

    def version(self) -> int:
        """Return the current model version, or 0 if no model has been published."""
        return self.table.head().version

    def notes(self) -> dict[str, Any]:
        """Return the notes stored with the current model, or an empty dict if there are none."""
        return self.table.head().properties.get("notes", {})

    def open(self, version: int | None = None) -> tuple[dict[str, Any], DataFrame]:
        """Return the metadata and node DataFrame for `version`, defaulting to the latest."""
        commit = self.table.head() if version is None else self.table.at(version)
        if "params" not in commit.properties:
            raise ModelError(f"there is no model at {self.table.location}")
        for data_dir in self.table.folders(commit):
            if not Location(self.table.spark, data_dir).exists():
                raise MissingTreesError(
                    f"the model at {self.table.location} has no tree data"
                )
        return commit.properties, self.table.read(commit)

    def load(self, version: int | None = None) -> Forest:
        """Load the model at `version`, defaulting to the latest."""
        metadata, nodes_df = self.open(version)
        return restore_forest(metadata, collect_nodes(nodes_df))


def restore_forest(metadata: Mapping[str, Any], nodes: pa.Table) -> Forest:
    """Build a validated forest from stored metadata and nodes."""
    schema = SampleSchema(**metadata["schema"])
    params = ForestParams(**metadata["params"])
    return Forest(metadata["uid"], schema, params, nodes)


def load_forest(spark: SparkSession, location: str) -> Forest:
    """Load the current model from a model store, model registry or MLlib model directory."""
    model_dir = Location(spark, location)
    if (model_dir / "forest_models.parquet").exists():
        return ModelRegistry(spark, location).load_current()
    store = ModelStore(spark, location)
    if store.version() == 0 and (model_dir / "metadata").exists():
        return load_mllib_forest(spark, location)
    return store.load()
