"""Import and export random forests in MLlib format for use with other Spark applications."""

from __future__ import annotations

import json
import time
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gradewood.errors import MissingTreesError, ModelError
from gradewood.forest import Forest, collect_nodes
from gradewood.schema import WINE, SampleSchema
from gradewood.session import create_local_df
from gradewood.sources.filesystem import Location, escape_glob

_COLUMNS_FILE = "columns.json"
# The subset of MLlib's saved node schema needed for forests with numeric features.
_SAVED_NODES_DDL = (
    "treeID int, nodeData struct<id: int, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def read_mllib_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Read the node table of a saved `RandomForestClassificationModel`."""
    data_dir = Location(spark, location) / "data"
    if not data_dir.exists():
        raise MissingTreesError(
            f"the model at {location} has metadata but no tree data"
        )
    nodes_df = spark.read.schema(_SAVED_NODES_DDL).parquet(escape_glob(data_dir.uri))
    return nodes_df.select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild AS left_child",
        "rightChild AS right_child",
        "split.featureIndex AS feature_index",
        "CASE WHEN leftChild < 0 THEN 0D "
        "WHEN split.numCategories < 0 THEN split.leftCategoriesOrThreshold[0] "
        "ELSE raise_error('categorical splits are not supported') END AS threshold",
        "impurityStats AS class_counts",
        "rawCount AS raw_count",
        "impurity",
        "gain",
    )


def load_mllib_forest(
    spark: SparkSession, location: str, schema: SampleSchema = WINE
) -> Forest:
    """Load a saved forest, or a pipeline of a `VectorAssembler` and a forest.

    A standalone forest maps features to `schema` by position, unless it includes a `columns.json`.
    """
    metadata = read_metadata(spark, location)
    if _class_name(metadata) == "PipelineModel":
        uids = metadata["paramMap"]["stageUids"]
        stage_paths = [f"{location}/stages/{i}_{uid}" for i, uid in enumerate(uids)]
        assembler = (
            read_metadata(spark, stage_paths[0]) if len(stage_paths) == 2 else metadata
        )
        if _class_name(assembler) != "VectorAssembler":
            raise ModelError(
                f"the pipeline at {location} is not an assembler and a forest"
            )
        features = assembler["paramMap"]["inputCols"]
        return load_mllib_forest(
            spark, stage_paths[1], replace(schema, features=features)
        )
    if _class_name(metadata) != "RandomForestClassificationModel":
        raise ModelError(
            f"{location} holds a {_class_name(metadata)}, not a random forest"
        )
    if (columns_file := Location(spark, location) / _COLUMNS_FILE).exists():
        schema = SampleSchema(**json.loads(columns_file.read_text()))
    return Forest.from_mllib(
        metadata, collect_nodes(read_mllib_nodes(spark, location)), schema
    )


def save_mllib_forest(spark: SparkSession, forest: Forest, location: str) -> None:
    """Save a forest to a new directory readable by `RandomForestClassificationModel.load`.

    MLlib does not store feature names, so their order is recorded in a `columns.json` sidecar file.
    """
    model_dir = Location(spark, location)
    if model_dir.exists():
        raise ModelError(f"{location} already exists")
    if forest.mllib_model is None:
        _convert_to_mllib(spark, forest, location)
    else:
        forest.mllib_model.save(location)
    (model_dir / _COLUMNS_FILE).publish_text(json.dumps(asdict(forest.schema)))


def _convert_to_mllib(spark: SparkSession, forest: Forest, location: str) -> None:
    """Write a forest backed only by a node table in MLlib's persistence format."""
    forest.node_frame(spark).selectExpr(
        "int(tree_no) AS treeID",
        """struct(
            int(node_no) AS id,
            double(array_position(class_counts, array_max(class_counts)) - 1) AS prediction,
            impurity, class_counts AS impurityStats, raw_count AS rawCount, gain,
            int(left_child) AS leftChild, int(right_child) AS rightChild,
            struct(
                int(feature_index) AS featureIndex,
                if(left_child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    ).write.parquet(f"{location}/data")

    def build_metadata(model_type: str, **extra_fields: Any) -> str:
        common_fields = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": forest.uid,
            "defaultParamMap": {},
        }
        return json.dumps(common_fields | extra_fields)

    tree_rows = [
        (i, build_metadata("DecisionTree", paramMap={}), 1.0)
        for i in range(forest.num_trees)
    ]
    tree_metadata_df = create_local_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet(f"{location}/treesMetadata")
    forest_metadata = build_metadata(
        "RandomForest",
        paramMap=forest.params.to_mllib() | {"labelCol": forest.schema.label},
        numFeatures=forest.num_features,
        numClasses=forest.num_classes,
        numTrees=forest.num_trees,
    )
    Location(spark, f"{location}/metadata/part-00000").publish_text(forest_metadata)


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read the JSON metadata of a saved MLlib model."""
    if not (Location(spark, location) / "metadata").exists():
        raise ModelError(f"there is no model at {location}")
    return json.loads(
        spark.read.text(escape_glob(f"{location}/metadata")).first().value
    )


def _class_name(metadata: dict[str, Any]) -> str:
    return metadata["class"].rpartition(".")[2]
