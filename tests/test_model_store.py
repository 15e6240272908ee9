"""Tests for publishing and loading models, including models saved by MLlib."""

import shutil

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from gradewood import WINE, Forest, ForestParams, SampleSchema
from gradewood.errors import ModelError
from gradewood.jobs.evaluate import validate_model, validate_model_folders
from gradewood.operators.features import usable_rows
from gradewood.operators.metrics import score_summary
from gradewood.operators.scoring import predict_with_scores
from gradewood.sources.catalog import read_table
from gradewood.sources.filesystem import Location
from gradewood.sources.mllib import save_mllib_forest
from gradewood.sources.model_store import ModelStore, load_forest
from tests.odd_tables import ROOT_ONLY_TREE
from tests.support import (
    features,
    make_node_table,
    reference_soft_vote,
    collect_sorted_rows,
    make_stump,
)

TREE = make_stump(1, 0.5, {0: 1}, {1: 1})


def make_small_forest(*trees):
    schema = SampleSchema(("z", "a"), "y", ",")
    params = ForestParams(num_trees=1, impurity="entropy")
    return Forest("small", schema, params, make_node_table(*trees))


def test_publish_fully_replaces_previous_model(spark, tmp_path, sample_data):
    store = ModelStore(spark, str(tmp_path))
    large = load_forest(spark, sample_data)
    small = make_small_forest(TREE)
    store.publish(large)
    store.publish(small, why="smaller")

    loaded = load_forest(spark, str(tmp_path))
    assert (loaded.uid, loaded.schema, loaded.params) == (
        small.uid,
        small.schema,
        small.params,
    )
    assert loaded.nodes.to_pylist() == small.nodes.to_pylist()
    portable = load_forest(spark, store.portable_folder())
    assert (portable.schema, portable.fingerprint) == (small.schema, small.fingerprint)
    ddl = "version int, properties struct<portable: string>"
    commits_df = spark.read.json(f"{tmp_path}/_commits/*.json", ddl)
    portable_dir = commits_df.selectExpr(
        "max_by(properties.portable, version)"
    ).first()[0]
    assert f"{tmp_path}/{portable_dir}" == store.portable_folder()
    assert (store.version(), store.notes()) == (2, {"why": "smaller"})
    assert store.load(version=1).fingerprint == large.fingerprint != loaded.fingerprint


def test_interrupted_publish_preserves_previous_model(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store = ModelStore(spark, str(tmp_path))
    store.publish(make_small_forest(TREE))
    monkeypatch.setattr(Location, "publish_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        store.publish(make_small_forest(ROOT_ONLY_TREE))
    assert store.load().depth == load_forest(spark, store.portable_folder()).depth == 1


def test_missing_model_or_tree_data_raises_model_error(spark, tmp_path):
    with pytest.raises(ModelError, match="no model"):
        load_forest(spark, str(tmp_path / "nothing"))
    ModelStore(spark, str(tmp_path / "whole")).publish(make_small_forest(TREE))
    shutil.copytree(tmp_path / "whole/_commits", tmp_path / "partial/_commits")
    with pytest.raises(ModelError, match="no tree data"):
        load_forest(spark, str(tmp_path / "partial"))


@pytest.mark.parametrize(
    ("trees", "message"),
    [
        ([TREE[:2]], "lacks some"),
        ([TREE, TREE], "lacks some"),
        ([make_stump(2, 0.5, {0: 1}, {1: 1})], "more than 2 features"),
        ([[(0, 0, 3, *TREE[0][3:]), TREE[2]]], "do not form trees"),
    ],
)
def test_rejects_malformed_trees(trees, message):
    with pytest.raises(ModelError, match=message):
        make_small_forest(*trees)


def test_rejects_model_exceeding_node_limit(spark, sample_data, monkeypatch):
    monkeypatch.setattr("gradewood.forest.MAX_NODES", 100)
    with pytest.raises(ModelError, match="100 tree nodes"):
        load_forest(spark, sample_data)


def test_imported_mllib_model_matches_mllib_predictions(spark, tmp_path, sample_data):
    samples_df = usable_rows(read_table(spark, sample_data, "validation_samples"))
    assembler = VectorAssembler(inputCols=WINE.features[::-1], outputCol="features")
    classifier = RandomForestClassifier(labelCol="quality", numTrees=5, seed=1)
    pipeline = Pipeline(stages=[assembler, classifier]).fit(samples_df)
    pipeline.save(str(tmp_path / "pipeline"))

    forest = load_forest(spark, str(tmp_path / "pipeline"))
    actual_df = predict_with_scores(samples_df, forest)
    expected_df = pipeline.transform(samples_df)
    for actual, expected in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert actual.prediction == expected.prediction
        assert actual.raw_scores == pytest.approx(list(expected.rawPrediction))
    evaluator = MulticlassClassificationEvaluator(
        labelCol="quality", metricName="accuracy"
    )
    accuracy = score_summary(actual_df, "quality").first().accuracy
    assert accuracy == pytest.approx(evaluator.evaluate(expected_df))

    stage_dir = tmp_path / f"pipeline/stages/1_{classifier.uid}"
    assert load_forest(spark, str(stage_dir)).fingerprint == forest.fingerprint
    shutil.copytree(stage_dir / "metadata", tmp_path / "partial/metadata")
    with pytest.raises(ModelError, match="no tree data"):
        load_forest(spark, str(tmp_path / "partial"))


def test_exported_model_loads_in_mllib_with_same_raw_scores(
    spark, tmp_path, sample_data
):
    forest = load_forest(spark, sample_data)
    model_path = str(tmp_path / "model")
    save_mllib_forest(spark, forest, model_path)
    assert load_forest(spark, model_path).fingerprint == forest.fingerprint
    raw_scores = RandomForestClassificationModel.load(model_path).predictRaw(
        Vectors.dense(features())
    )
    assert list(raw_scores) == pytest.approx(
        reference_soft_vote(forest.nodes.to_pylist(), features())[1]
    )
    with pytest.raises(ModelError, match="already exists"):
        save_mllib_forest(spark, forest, model_path)


def test_model_without_tree_data_is_reported_alongside_valid_models(
    spark, tmp_path, odd_data
):
    save_mllib_forest(spark, load_forest(spark, odd_data), str(tmp_path / "whole"))
    shutil.copytree(tmp_path / "whole/metadata", tmp_path / "bare/metadata")
    model_dirs = {1: str(tmp_path / "bare"), 2: str(tmp_path / "whole")}
    lines_df = read_table(spark, odd_data, "validation_lines")

    tables = validate_model_folders(spark, lines_df, model_dirs, str(tmp_path / "out"))
    (metrics,) = collect_sorted_rows(
        validate_model(spark, lines_df, odd_data, str(tmp_path / "one"))["metrics"]
    )
    expected = [(1, 2, 8, "no_trees", *[None] * 5), (2, 2, 8, "validated", *metrics)]
    assert collect_sorted_rows(tables["metrics"]) == expected
    assert (
        collect_sorted_rows(tables["prediction_preview"], "model_id")
        == [(2,)] * metrics[0]
    )
