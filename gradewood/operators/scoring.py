"""Batch and streaming random forest scoring, as a narrow transformation over Arrow batches.

A row with a null, NaN or infinite feature gets null results; nothing is imputed. No label is
required, and features are resolved by name.

Voting runs in NumPy because that is several times faster than MLlib's row-by-row `transform` or
nested SQL conditions, which also take seconds to plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, posexplode

from gradewood.forest import Forest
from gradewood.functions.values import quoted
from gradewood.functions.voting import to_list_array, build_feature_matrix


def _apply_scoring_udf(
    score_fn: Callable[..., pa.Array],
    return_type: str,
    forest: Forest,
    *leading_columns: str,
) -> Column:
    # The scoring functions are deterministic. Marking the UDF nondeterministic stops the optimizer
    # from inlining it into a downstream filter, which would evaluate the forest twice.
    udf = arrow_udf(score_fn, return_type).asNondeterministic()
    return udf(
        *leading_columns,
        *(expr(f"double({quoted(name)})") for name in forest.schema.features),
    )


def prediction(forest: Forest) -> Column:
    """Predict the grade by soft voting. Predictions in one `select` share a pass over the rows."""
    voter = forest.voter

    def predict_grade(*features: pa.Array) -> pa.Array:
        matrix, invalid_mask = build_feature_matrix(features)
        return pa.array(voter.predict(matrix), mask=invalid_mask)

    return _apply_scoring_udf(predict_grade, "int", forest)


def predict(df: DataFrame, forest: Forest) -> DataFrame:
    """Add a `prediction` column with the predicted grade."""
    return df.withColumn("prediction", prediction(forest))


def predict_with_scores(df: DataFrame, forest: Forest) -> DataFrame:
    """Add `prediction`, its `probability`, and `raw_scores` (vote totals indexed from grade 0)."""
    voter = forest.voter

    def soft_vote(*features: pa.Array) -> pa.Array:
        matrix, invalid_mask = build_feature_matrix(features)
        predictions, raw_scores = voter.vote(matrix)
        arrays = [
            pa.array(predictions, mask=invalid_mask),
            to_list_array(raw_scores, invalid_mask),
        ]
        return pa.StructArray.from_arrays(arrays, ["prediction", "raw_scores"])

    vote = _apply_scoring_udf(
        soft_vote, "prediction int, raw_scores array<double>", forest
    )
    scored_df = df.withColumn("_vote", vote).select("*", "_vote.*").drop("_vote")
    return scored_df.withColumn(
        "probability", get("raw_scores", "prediction") / voter.num_votes
    )


def grade_probabilities(df: DataFrame, forest: Forest, key: str) -> DataFrame:
    """Return `raw_score`, `probability` and `is_prediction` for each complete sample and grade."""
    scores_df = predict_with_scores(df, forest).select(
        key, "prediction", posexplode("raw_scores").alias("grade", "raw_score")
    )
    return scores_df.select(
        key,
        "grade",
        "raw_score",
        (col("raw_score") / forest.voter.num_votes).alias("probability"),
        (col("grade") == col("prediction")).alias("is_prediction"),
    )


def predict_by_model(
    df: DataFrame, forests: Mapping[int, Forest], model_id_column: str
) -> DataFrame:
    """Add `prediction` from the forest matching each row's model ID, or null if none matches.

    Each row is scored by at most one forest, regardless of the number of forests.
    """
    if len({forest.schema.features for forest in forests.values()}) != 1:
        raise ValueError("the forests must share their features and their order")
    voters = {model_id: forest.voter for model_id, forest in forests.items()}

    def predict_routed(*columns: pa.Array) -> pa.Array:
        matrix, invalid_mask = build_feature_matrix(columns[1:])
        encoded_ids = columns[0].dictionary_encode()
        codes = encoded_ids.indices.fill_null(-1).to_numpy()
        predictions = np.full(len(codes), -1, dtype=np.int32)
        for code, model_id in enumerate(encoded_ids.dictionary.to_pylist()):
            if model_id in voters:
                predictions[codes == code] = voters[model_id].predict(
                    matrix[:, codes == code]
                )
        return pa.array(predictions, mask=invalid_mask | (predictions < 0))

    first_forest = next(iter(forests.values()))
    return df.withColumn(
        "prediction",
        _apply_scoring_udf(predict_routed, "int", first_forest, model_id_column),
    )


def predictions_by_tree_count(forest: Forest) -> Column:
    """Return an array of predictions using the first tree, the first two trees, and so on."""
    return _staged_predictions(forest, forest.voter.predict_by_tree_count)


def predictions_by_depth(forest: Forest) -> Column:
    """Return an array of predictions with the forest truncated to depth 0, depth 1, and so on."""
    return _staged_predictions(forest, forest.voter.predict_by_depth)


def _staged_predictions(
    forest: Forest, predict_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    def predict_staged(*features: pa.Array) -> pa.Array:
        matrix, invalid_mask = build_feature_matrix(features)
        return to_list_array(predict_fn(matrix), invalid_mask)

    return _apply_scoring_udf(predict_staged, "array<int>", forest)
