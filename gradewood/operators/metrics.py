"""Classification metrics for grade predictions. Each starts with a map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode_outer,
    struct,
    try_divide,
)

from gradewood.forest import Forest
from gradewood.functions.values import quoted
from gradewood.functions.voting import TIE_TOLERANCE
from gradewood.operators import scoring


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return 2TP / (2TP + FP + FN), or null if all counts are zero."""
    return try_divide(2 * tp, 2 * tp + fp + fn)


def is_correct(label_col: str) -> Column:
    """Return whether `prediction` equals the label."""
    return col("prediction") == col(quoted(label_col))


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add `accuracy` and `micro_f1` from `n_rows` and `n_correct`; both are null for zero rows.

    A misclassified row is a false positive for one grade and a false negative for another, so
    micro-averaged F1 equals accuracy. MLlib's `f1` is a different metric.
    """
    n_correct = col("n_correct")
    n_incorrect = col("n_rows") - col("n_correct")
    return counts_df.withColumns(
        {
            "accuracy": try_divide("n_correct", "n_rows"),
            "micro_f1": f1(n_correct, n_incorrect, n_incorrect),
        }
    )


def score_summary(
    scored_df: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `n_correct`, `accuracy` and `micro_f1` per group, or as one overall row."""
    counts_df = scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"), count_if(is_correct(label_col)).alias("n_correct")
    )
    return with_rates(counts_df)


def confusion_counts(
    scored_df: DataFrame, label_col: str, weight: str | None = None
) -> DataFrame:
    """Return the confusion matrix as `n_rows` and `share_of_grade` per grade and prediction.

    `weight` names a column holding the number of samples each row represents.
    """
    n_rows = count("*") if weight is None else F.sum(weight)
    counts_df = scored_df.groupBy(quoted(label_col), "prediction").agg(
        n_rows.alias("n_rows")
    )
    grade_total = F.sum("n_rows").over(Window.partitionBy(quoted(label_col)))
    return counts_df.withColumn("share_of_grade", col("n_rows") / grade_total)


def grade_scores(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return counts, precision, recall and F1 per actual or predicted grade, plus micro-F1."""
    is_actual = col(quoted(label_col)) == col("_grade")
    is_predicted = col("prediction") == col("_grade")
    row_grades = array_distinct(array(quoted(label_col), "prediction"))
    counts_df = (
        scored_df.withColumn("_grade", explode(row_grades))
        .groupBy(col("_grade").alias("grade"))
        .agg(
            count_if(is_actual & is_predicted).alias("tp"),
            count_if(~is_actual & is_predicted).alias("fp"),
            count_if(is_actual & ~is_predicted).alias("fn"),
        )
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    grade_metrics = struct(
        "*",
        try_divide(tp, tp + fp).alias("grade_precision"),
        try_divide(tp, tp + fn).alias("grade_recall"),
        f1(tp, fp, fn).alias("grade_f1"),
    )
    # The collected list is bounded: one entry per grade, so at most 100.
    overall_df = counts_df.agg(
        collect_list(grade_metrics).alias("grades"),
        f1(F.sum(tp), F.sum(fp), F.sum(fn)).alias("micro_f1"),
    )
    return overall_df.select(inline("grades"), "micro_f1")


def confidence_curve(
    samples_df: DataFrame, forest: Forest, n_bands: int = 10
) -> DataFrame:
    """Return accuracy per equal-width, zero-based `band` of the predicted grade's probability.

    Use it to choose the confidence threshold above which predictions need no further review.
    """
    # Reuse the voting tolerance so that probabilities on a band boundary are binned consistently.
    band = least(floor(col("probability") * n_bands + TIE_TOLERANCE), lit(n_bands - 1))
    return (
        scoring.predict_with_scores(samples_df, forest)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_correct(forest.schema.label)).alias("n_correct"),
            avg("probability").alias("mean_probability"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_rows"))
    )


def compare_predictions(
    samples_df: DataFrame, label_col: str, predictions: Column, n_candidates: int
) -> DataFrame:
    """Evaluate an array of candidate predictions in one pass over the samples.

    The result has a `score_summary` row for each `candidate` (the zero-based array index),
    even if there are no samples.
    """
    counts_df = (
        samples_df.select(quoted(label_col), predictions.alias("_rivals"))
        .select(
            quoted(label_col),
            posexplode_outer("_rivals").alias("candidate", "prediction"),
        )
        .selectExpr(
            "candidate",
            "1L AS n_rows",
            f"bigint(prediction <=> {quoted(label_col)}) AS hits",
        )
    )
    zero_count_df = samples_df.sparkSession.range(
        n_candidates, numPartitions=1
    ).selectExpr("int(id) AS candidate", "0L AS n_rows", "0L AS hits")
    return with_rates(
        counts_df.unionByName(zero_count_df)
        .groupBy("candidate")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("hits").alias("n_correct"))
    )


def compare_forests(samples_df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Evaluate several forests on the same usable samples; `candidate` is the forest's index."""
    predictions = array(*map(scoring.prediction, forests))
    return compare_predictions(
        samples_df, forests[0].schema.label, predictions, len(forests)
    )


def tree_count_curve(samples_df: DataFrame, forest: Forest) -> DataFrame:
    """Return the accuracy of the first `num_trees` trees for every count, without refitting."""
    staged_predictions = scoring.predictions_by_tree_count(forest)
    curve_df = compare_predictions(
        samples_df, forest.schema.label, staged_predictions, forest.num_trees
    )
    return curve_df.selectExpr(
        "candidate + 1 AS num_trees", "n_rows", "n_correct", "accuracy"
    )


def depth_curve(samples_df: DataFrame, forest: Forest) -> DataFrame:
    """Return the accuracy of the forest truncated at each `depth`, without refitting."""
    staged_predictions = scoring.predictions_by_depth(forest)
    curve_df = compare_predictions(
        samples_df, forest.schema.label, staged_predictions, forest.depth + 1
    )
    return curve_df.selectExpr("candidate AS depth", "n_rows", "n_correct", "accuracy")
