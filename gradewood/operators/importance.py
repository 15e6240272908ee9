"""Split-based and permutation feature importance for random forests."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from gradewood.forest import Forest
from gradewood.functions.draws import DEFAULT_SEED, seeded_hash
from gradewood.functions.values import quoted
from gradewood.operators.metrics import is_correct
from gradewood.operators.scoring import predict

ROWS_PER_CYCLE = 4096
_BASELINE_INDEX = -1


def split_importance(spark: SparkSession, forest: Forest) -> DataFrame:
    """Compute the importance of each `feature_index` used in a split.

    A split's weight is its gain times the number of training rows that reached it. Weights are
    normalized per tree and averaged over the trees with a positive total.
    """
    splits_df = forest.node_frame(spark).filter("left_child >= 0")
    weights_df = splits_df.groupBy("tree_no", "feature_index").agg(
        expr(
            "sum(gain * aggregate(class_counts, 0D, (total, n) -> total + n)) AS weight"
        )
    )
    totals_df = weights_df.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("tree_no"))
    )
    positive_totals_df = totals_df.filter("total > 0")
    n_trees = positive_totals_df.select("tree_no").distinct().count()
    importance = F.sum(col("weight") / col("total")) / max(n_trees, 1)
    return positive_totals_df.groupBy("feature_index").agg(
        importance.alias("split_importance")
    )


def shuffled_accuracy(
    samples_df: DataFrame, key: Sequence[str], forest: Forest, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `n_rows`, baseline `accuracy` and the accuracy after permuting each `feature_index`.

    Rows are randomly partitioned into cycles of bounded length, and each takes the values of the
    next row in its cycle. Every row is thus equally likely to be the source, one shuffle serves
    all features, and no task processes the whole table. `key` must be unique.
    """
    features = [quoted(name) for name in forest.schema.features]
    n_cycles = max(1, math.ceil(samples_df.count() / ROWS_PER_CYCLE))
    cycle_window = Window.partitionBy(
        pmod(seeded_hash(key, seed, "cycle"), lit(n_cycles))
    )
    cycle_window = cycle_window.orderBy(
        seeded_hash(key, seed, "place"), *map(quoted, key)
    )
    values = array(*features)
    next_values = coalesce(
        lead(values).over(cycle_window), first(values).over(cycle_window)
    )

    permuted_index = col("_shuffled")
    variants_df = samples_df.withColumn("_donor", next_values).select(
        "*", explode(lit([_BASELINE_INDEX, *range(len(features))])).alias("_shuffled")
    )
    permuted_cols = {
        name: when(permuted_index == i, col("_donor")[i]).otherwise(col(quoted(name)))
        for i, name in enumerate(forest.schema.features)
    }
    correct = is_correct(forest.schema.label)
    counts_df = predict(variants_df.withColumns(permuted_cols), forest).agg(
        count_if(permuted_index == _BASELINE_INDEX).alias("n_rows"),
        count_if(correct & (permuted_index == _BASELINE_INDEX)).alias("n_correct"),
        array(
            *(count_if(correct & (permuted_index == i)) for i in range(len(features)))
        ).alias("hits"),
    )
    return counts_df.select(
        "*", posexplode("hits").alias("feature_index", "n_left")
    ).select(
        "feature_index",
        "n_rows",
        try_divide("n_correct", "n_rows").alias("accuracy"),
        try_divide("n_left", "n_rows").alias("shuffled_accuracy"),
    )
