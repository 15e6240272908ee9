"""Trained random forest model: its node table, feature order and hyperparameters."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from gradewood.errors import MissingTreesError, ModelError
from gradewood.functions.voting import ForestPredictor
from gradewood.schema import SampleSchema

# Every executor receives the whole model, so its size is checked before training or loading.
# Thirty full trees of depth 6 have 3,810 nodes; this limit allows thirty of depth 17.
MAX_NODES = 8_000_000

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "left_child",
    "right_child",
    "feature_index",
    "threshold",
    "class_counts",
    "raw_count",
    "impurity",
    "gain",
)

# Maps each ForestParams field to its MLlib parameter name.
_MLLIB_NAMES = {
    "num_trees": "numTrees",
    "max_depth": "maxDepth",
    "impurity": "impurity",
    "max_bins": "maxBins",
    "feature_subset": "featureSubsetStrategy",
    "bootstrap": "bootstrap",
    "subsampling_rate": "subsamplingRate",
    "min_rows_per_node": "minInstancesPerNode",
    "min_gain": "minInfoGain",
}


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. `sqrt` considers 4 of 11 features per split, or 8 of 64."""

    num_trees: int = 30
    max_depth: int = 6
    impurity: str = "gini"
    max_bins: int = 32
    feature_subset: str = "sqrt"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    min_rows_per_node: int = 1
    min_gain: float = 0.0

    @classmethod
    def from_mllib(cls, metadata: Mapping[str, Any]) -> ForestParams:
        """Parse MLlib model metadata. Explicitly set parameters override the defaults."""
        param_map = {
            **metadata.get("defaultParamMap", {}),
            **metadata.get("paramMap", {}),
        }
        param_map["numTrees"] = metadata["numTrees"]
        return cls(
            **{
                field: param_map[name]
                for field, name in _MLLIB_NAMES.items()
                if name in param_map
            }
        )

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the node count of a forest trained on `n_rows` rows."""
        return self.num_trees * (2 * min(2**self.max_depth, n_rows) - 1)

    def check_size(self, n_rows: int) -> None:
        """Raise `ModelError` before training if the forest could exceed `MAX_NODES`."""
        upper_bound = self.most_nodes(n_rows)
        if upper_bound > MAX_NODES:
            raise ModelError(
                f"{self} could grow {upper_bound:,} tree nodes; the limit is {MAX_NODES:,}"
            )

    def to_mllib(self) -> dict[str, Any]:
        """Return keyword arguments for `RandomForestClassifier`."""
        return {name: getattr(self, field) for field, name in _MLLIB_NAMES.items()}


def collect_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect a node table to the driver, raising `ModelError` if it exceeds `MAX_NODES`."""
    node_table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if len(node_table) > MAX_NODES:
        raise ModelError(f"cannot load more than {MAX_NODES:,} tree nodes at a time")
    return node_table


class Forest:
    """A validated random forest. `nodes` has the `NODE_COLUMNS`; node 0 is each tree's root.

    An internal node routes a sample left if its feature value is at or below the threshold. For a
    leaf, both children and the feature index are -1. `class_counts` holds a node's weight per
    grade, starting at grade 0. A newly trained forest may hold the equivalent MLlib model in
    `mllib_model`.
    """

    mllib_model: RandomForestClassificationModel | None = None

    def __init__(
        self, uid: str, schema: SampleSchema, params: ForestParams, nodes: pa.Table
    ):
        if len(nodes) == 0:
            raise MissingTreesError(f"model {uid} has no tree data")
        self.uid = uid
        self.schema = schema
        self.params = params
        self.nodes = nodes.select(NODE_COLUMNS).sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        self.voter = self._build_voter()

    @classmethod
    def from_mllib(
        cls, metadata: Mapping[str, Any], nodes: pa.Table, schema: SampleSchema
    ) -> Forest:
        """Build a forest from MLlib model metadata, a node table and a feature schema."""
        uid = metadata["uid"]
        num_features = metadata["numFeatures"]
        if num_features != len(schema.features):
            raise ModelError(
                f"model {uid} takes {num_features} features, not {len(schema.features)}"
            )
        return cls(uid, schema, ForestParams.from_mllib(metadata), nodes)

    @property
    def num_trees(self) -> int:
        return len(self.voter.roots)

    @property
    def num_features(self) -> int:
        return len(self.schema.features)

    @property
    def num_classes(self) -> int:
        """The highest grade in the training data, plus one."""
        return self.voter.num_classes

    @property
    def num_leaves(self) -> int:
        return len(self.nodes.filter(pc.field("left_child") < 0))

    @property
    def depth(self) -> int:
        """The maximum number of edges from a root to a leaf."""
        return self.voter.depth

    @property
    def fingerprint(self) -> str:
        """A hash of the arrays used for prediction. Unlike `uid`, it identifies model content."""
        predictor = self.voter
        arrays = (
            predictor.children,
            predictor.feature,
            predictor.threshold,
            predictor.grades,
            predictor.shares,
        )
        return hashlib.sha256(b"".join(array.tobytes() for array in arrays)).hexdigest()

    def node_frame(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with one row per node."""
        return spark.createDataFrame(self.nodes)

    def _build_voter(self) -> ForestPredictor:
        tree_ids, node_ids, left, right, feature_indices = (
            self.nodes[name].to_numpy().astype(np.int64) for name in NODE_COLUMNS[:5]
        )
        # Each node key packs the tree id into the high 32 bits and the node id into the low 32.
        node_keys = (tree_ids << 32) + node_ids
        child_keys = (
            np.where(left < 0, node_ids, np.stack([left, right])).T
            + (tree_ids << 32)[:, None]
        )
        children = np.searchsorted(node_keys, child_keys).clip(max=len(node_keys) - 1)
        roots = np.flatnonzero(node_ids == 0)
        if (
            len(roots) != self.params.num_trees
            or (node_keys[children] != child_keys).any()
        ):
            raise ModelError(f"model {self.uid} lacks some of its tree data")
        if feature_indices.max() >= self.num_features:
            raise ModelError(
                f"model {self.uid} tests more than {self.num_features} features"
            )

        depth, frontier, n_visited = 0, roots, len(roots)
        while len(frontier := children[frontier[left[frontier] >= 0]].ravel()):
            depth = depth + 1
            n_visited = n_visited + len(frontier)
            if n_visited > len(node_keys):
                raise ModelError(f"the nodes of model {self.uid} do not form trees")

        class_counts = (
            pc.list_flatten(self.nodes["class_counts"])
            .to_numpy()
            .reshape(len(node_ids), -1)
        )
        if not class_counts.any():
            raise ModelError(f"no tree of model {self.uid} has seen a row")
        threshold = self.nodes["threshold"].to_numpy()
        return ForestPredictor(
            roots, depth, children, feature_indices.clip(min=0), threshold, class_counts
        )
