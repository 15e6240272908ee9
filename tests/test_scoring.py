"""Tests for soft-voting predictions and evaluation metrics."""

import pytest

from gradewood import WINE, Forest, ForestParams
from gradewood.operators import metrics, scoring
from gradewood.operators.features import usable_rows
from gradewood.session import create_local_df
from gradewood.sources.catalog import SCHEMAS, read_table
from gradewood.sources.registry import ModelRegistry
from tests.odd_tables import ALCOHOL, ROOT_ONLY_TREE
from tests.support import (
    INF,
    NAN,
    features,
    make_node_table,
    reference_soft_vote,
    collect_sorted_rows,
    make_stump,
)


def make_forest(*trees):
    return Forest(
        "test", WINE, ForestParams(num_trees=len(trees)), make_node_table(*trees)
    )


def make_alcohol_samples(spark, *values):
    rows = [(sample_id, *features(value), 5) for sample_id, value in enumerate(values)]
    return create_local_df(spark, rows, SCHEMAS["validation_samples"])


def collect_predictions(scored_df):
    return [
        prediction
        for _, prediction in collect_sorted_rows(scored_df, "sample_id", "prediction")
    ]


def test_stored_forests_match_reference_soft_vote(spark, sample_data):
    registry = ModelRegistry(spark, sample_data)
    samples_df = usable_rows(
        read_table(spark, sample_data, "validation_samples")
    ).limit(40)
    (models,) = registry.groups()
    for forest in registry.load(models).values():
        nodes = forest.nodes.to_pylist()
        for row in scoring.predict_with_scores(samples_df, forest).collect():
            expected_label, expected_scores = reference_soft_vote(
                nodes, [row[name] for name in WINE.features]
            )
            assert (row.prediction, row.raw_scores) == (
                expected_label,
                pytest.approx(expected_scores),
            )
            assert row.probability == pytest.approx(
                expected_scores[expected_label] / forest.num_trees
            )


def test_threshold_value_goes_left_and_null_or_non_finite_predicts_null(spark):
    forest = make_forest(make_stump(ALCOHOL, 10.0, {5: 1}, {6: 1}))
    samples_df = make_alcohol_samples(spark, 10.0, 10.000000000000002, None, NAN, INF)
    assert collect_predictions(scoring.predict(samples_df, forest)) == [
        5,
        6,
        None,
        None,
        None,
    ]


def test_near_tie_resolves_to_lowest_grade(spark):
    forest = make_forest(
        make_stump(ALCOHOL, 10.0, {4: 1, 6: 1 + 1e-10}, {4: 1, 6: 1 + 1e-7})
    )
    assert collect_predictions(
        scoring.predict(make_alcohol_samples(spark, 9.0, 11.0), forest)
    ) == [4, 6]


def test_prediction_uses_soft_voting_and_ignores_leaf_size(spark):
    uncertain_tree = make_stump(ALCOHOL, 10.0, {5: 510, 6: 490}, {5: 1})
    confident_tree = make_stump(ALCOHOL, 10.0, {6: 1}, {5: 1})
    forest = make_forest(uncertain_tree, uncertain_tree, confident_tree)
    assert collect_predictions(
        scoring.predict(make_alcohol_samples(spark, 9.0), forest)
    ) == [6]


def test_depth_curve_of_root_only_forest_has_single_depth(spark):
    curve_df = metrics.depth_curve(
        make_alcohol_samples(spark, 9.0), make_forest(ROOT_ONLY_TREE)
    )
    assert collect_sorted_rows(curve_df) == [(0, 1, 0, 0.0)]


def test_predict_by_model_selects_forest_per_row(spark):
    forests = {
        0: make_forest(ROOT_ONLY_TREE),
        2: make_forest(make_stump(ALCOHOL, 10.0, {5: 1}, {6: 1})),
    }
    scored_df = scoring.predict_by_model(
        make_alcohol_samples(spark, 11.0, 11.0, 11.0), forests, "sample_id"
    )
    assert collect_predictions(scored_df) == [4, None, 6]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(5, 5), (5, 5), (5, 5), (6, 5)], (4, 3, 0.75, 0.75)),
        ([(5, 6), (93, 5)], (2, 0, 0.0, 0.0)),
        ([], (0, 0, None, None)),
    ],
)
def test_micro_f1_equals_accuracy(spark, pairs, expected):
    scored_df = create_local_df(spark, pairs, "quality int, prediction int")
    assert collect_sorted_rows(metrics.score_summary(scored_df, "quality")) == [
        expected
    ]
