"""Derive shallower forests by truncating a deeper one instead of refitting.

MLlib grows all trees together, one level per pass over the data. Its bins, bootstrap samples and
per-node feature subsets are determined by the data and the seed; the depth limit only stops
training. Forests that differ only in depth limit therefore share their upper levels. The number
of trees does affect the random sampling, so forests of different sizes share nothing.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewood.forest import Forest, ForestParams

# MLlib's default histogram memory budget per pass. Like the seed, it affects the fitted trees.
HISTOGRAM_MB = 256

_LEAF = {
    "left_child": -1,
    "right_child": -1,
    "feature_index": -1,
    "threshold": 0.0,
    "gain": -1.0,
}


def fits_level_wise(params: ForestParams, num_features: int, num_classes: int) -> bool:
    """Return True if every level is guaranteed to fit in one pass, so deeper fits share them.

    MLlib processes a wider level in batches and descends between them, reordering its random draws.
    """
    max_level_nodes = params.num_trees * 2 ** (params.max_depth - 1)
    node_bytes = 8 * num_features * params.max_bins * num_classes
    return (
        params.max_depth > 0 and max_level_nodes * node_bytes <= HISTOGRAM_MB * 1024**2
    )


def truncate_forest(forest: Forest, max_depth: int) -> Forest:
    """Truncate `forest` to `max_depth`. Matches a refit if `fits_level_wise` holds at that depth."""
    if max_depth == forest.params.max_depth:
        return forest
    nodes = forest.nodes
    children = forest.voter.children.reshape(-1, 2)
    class_counts = (
        pc.list_flatten(nodes["class_counts"]).to_numpy().reshape(len(nodes), -1)
    )
    keep_mask, is_leaf, max_depth_nodes = _plan_pruning(
        forest, class_counts.argmax(axis=1), max_depth
    )

    # Nodes are numbered depth-first, so the retained nodes keep their relative order.
    positions = keep_mask.cumsum()
    node_ids = positions - positions[forest.voter.roots][nodes["tree_no"].to_numpy()]
    # Impurity -1 marks a node with no valid split. None is tried at the depth limit, so recompute.
    impurity = nodes["impurity"].to_numpy().copy()
    no_split_nodes = max_depth_nodes[impurity[max_depth_nodes] == -1]
    impurity[no_split_nodes] = _impurity(
        class_counts[no_split_nodes], forest.params.impurity
    )

    left, right = node_ids[children].T
    columns = dict(zip(nodes.column_names, nodes.columns))
    columns |= {
        "node_no": node_ids,
        "left_child": left,
        "right_child": right,
        "impurity": impurity,
    }
    columns |= {
        name: np.where(is_leaf, leaf_value, columns[name])
        for name, leaf_value in _LEAF.items()
    }
    truncated_nodes = pa.table(columns, nodes.schema).filter(keep_mask)
    params = replace(forest.params, max_depth=max_depth)
    return Forest(
        f"{forest.uid}_depth{max_depth}", forest.schema, params, truncated_nodes
    )


def _plan_pruning(
    forest: Forest, majority_class: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the retained-node mask, the leaf mask and the indices of the nodes at `max_depth`.

    As in any fitted tree, sibling leaves with the same majority class are merged into their parent.
    """
    children = forest.voter.children.reshape(-1, 2)
    is_leaf = forest.nodes["left_child"].to_numpy() < 0
    keep_mask = np.zeros_like(is_leaf)
    level_nodes = forest.voter.roots
    splits_by_level = []
    for _ in range(max_depth):
        keep_mask[level_nodes] = True
        splits_by_level.append(level_nodes[~is_leaf[level_nodes]])
        level_nodes = children[splits_by_level[-1]].ravel()
    keep_mask[level_nodes] = is_leaf[level_nodes] = True
    for parents in reversed(splits_by_level):
        left, right = children[parents].T
        merged = parents[
            is_leaf[left]
            & is_leaf[right]
            & (majority_class[left] == majority_class[right])
        ]
        is_leaf[merged] = True
        keep_mask[children[merged]] = False
    return keep_mask, is_leaf, level_nodes


def _impurity(class_counts: np.ndarray, criterion: str) -> np.ndarray:
    probs = class_counts / class_counts.sum(axis=1, keepdims=True)
    if criterion.lower() == "gini":
        return 1 - (probs**2).sum(axis=1)
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)
