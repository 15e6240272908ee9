"""Tests for split-based and permutation feature importance."""

import math

import pytest

from gradewood import WINE
from gradewood.jobs.evaluate import compute_feature_importance
from gradewood.plans import evaluation
from gradewood.session import create_local_df
from gradewood.sources.catalog import SAMPLE_KEY, SCHEMAS
from tests.support import NAN, features, collect_sorted_rows, run_sql

SPLIT_SHARES_SQL = """
WITH splits AS (
    SELECT tree_no, feature_index, gain * list_sum(class_counts) AS weight,
           weight / sum(weight) OVER (PARTITION BY tree_no) AS share
    FROM forest_nodes
    WHERE left_child >= 0 AND model_id = (SELECT arg_max(model_id, saved_at) FROM forest_models)
)
SELECT feature_index, sum(share) / (SELECT count(DISTINCT tree_no) FROM splits) AS share
FROM splits GROUP BY ALL
"""


def test_permutation_reduces_accuracy_only_for_predictive_feature(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr("gradewood.operators.importance.ROWS_PER_CYCLE", 300)
    rows = [(n, *features(9.0 + 3 * (n < 1000)), 5 + (n < 1000)) for n in range(2000)]
    df = create_local_df(
        spark, [*rows, (-1, *features(NAN), 5)], SCHEMAS["validation_samples"]
    )
    report = collect_sorted_rows(compute_feature_importance(df, SAMPLE_KEY, odd_data))

    by_feature = {name: metrics for name, *metrics in report}
    assert by_feature.pop("alcohol") == [
        0.5,
        2000,
        1.0,
        pytest.approx(0.5, abs=3 / math.sqrt(2000)),
    ]
    assert by_feature.pop("fixed_acidity") == [0.5, 2000, 1.0, 1.0]
    assert list(by_feature.values()) == [[0.0, 2000, 1.0, 1.0]] * 9
    assert (
        collect_sorted_rows(
            compute_feature_importance(df.repartition(7), SAMPLE_KEY, odd_data)
        )
        == report
    )


def test_split_importance_averages_normalized_gain_across_trees(spark, sample_data):
    shares = run_sql(SPLIT_SHARES_SQL, sample_data).to_pylist()
    expected = {WINE.features[row["feature_index"]]: row["share"] for row in shares}
    report_df = evaluation.feature_importance(spark, sample_data)
    actual = dict(collect_sorted_rows(report_df, "column_name", "split_importance"))
    assert actual == pytest.approx(dict.fromkeys(WINE.features, 0.0) | expected)


def test_empty_input_still_lists_every_feature(spark, empty_data):
    report_df = evaluation.feature_importance(spark, empty_data)
    assert (
        collect_sorted_rows(report_df, "n_rows", "accuracy", "shuffled_accuracy")
        == [(0, None, None)] * 11
    )
