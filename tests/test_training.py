"""Tests for training, tuning and experiments, covering invariants and holdout accuracy."""

import math
import random
from contextlib import suppress
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from gradewood import WINE
from gradewood.errors import ModelError, NoTrainingDataError, RejectedDataError
from gradewood.jobs import experiments, release, train, tune
from gradewood.operators.features import usable_rows
from gradewood.operators.metrics import compare_forests
from gradewood.operators.scoring import predict_with_scores
from gradewood.operators.training import (
    MAX_ROWS_PER_PARTITION,
    TrainingSet,
    get_partition_count,
    train_forest,
)
from gradewood.plans import duckdb_sql, training
from gradewood.session import create_local_df
from gradewood.sources.catalog import SAMPLE_KEY, SCHEMAS, read_table
from gradewood.sources.model_store import ModelStore, load_forest
from gradewood.sources.tables import Table
from tests.support import (
    HEADER,
    NAN,
    SMALL_FOREST,
    features,
    accuracy_gain_over_majority,
    learnable_lines,
    learnable_samples,
    number_lines,
    reference_soft_vote,
    collect_sorted_rows,
    run_sql,
)

RANDOM_SUBSETS = replace(SMALL_FOREST, num_trees=6, feature_subset="sqrt")


def make_training_df(spark, samples):
    rows = [(sample_id, *sample) for sample_id, sample in enumerate(samples)]
    return create_local_df(spark, rows, SCHEMAS["training_samples"])


def count_lines(data_dir, relation, condition="fault IS NULL"):
    return len(
        run_sql(
            f"SELECT line_no FROM {duckdb_sql.parsed(relation, condition)}", data_dir
        )
    )


def accuracy_gain(predictions, column="prediction"):
    return accuracy_gain_over_majority(
        collect_sorted_rows(predictions, "quality", column)
    )


def make_noisy_df(spark, labels, n_rows=600):
    """Build repeated feature rows with random labels, so some nodes tie, merge or cannot split."""
    rng = random.Random(5)
    feature_rows = [[rng.random() for _ in WINE.features] for _ in range(n_rows // 4)]
    return make_training_df(
        spark, [[*rng.choice(feature_rows), rng.choice(labels)] for _ in range(n_rows)]
    )


def assert_same_forest(actual, expected):
    assert actual.params == expected.params
    columns = expected.nodes.to_pydict()
    columns["impurity"] = pytest.approx(columns["impurity"], abs=1e-12)
    assert actual.nodes.to_pydict() == columns


@pytest.fixture
def grown(monkeypatch):
    """Record the parameters of every ``TrainingSet.fit`` call."""
    fit_calls, original_fit = [], TrainingSet.fit

    def spy_fit(self, params):
        fit_calls.append(params)
        return original_fit(self, params)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return fit_calls


def test_seeded_training_is_independent_of_partitioning_and_row_order(spark):
    samples = make_training_df(spark, learnable_samples(6000))
    shuffled_df = samples.repartition(5).sortWithinPartitions("alcohol")
    first, second, reseeded = (
        train_forest(df, SAMPLE_KEY, params=SMALL_FOREST, seed=seed).fingerprint
        for df, seed in ((samples, 1), (shuffled_df, 1), (samples, 2))
    )
    assert first == second != reseeded


def test_training_is_deterministic_under_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("executor lost")

    samples = make_training_df(spark, learnable_samples(500))
    flaky_df = samples.mapInArrow(fail_on_first_attempt, samples.schema)
    baseline, retried = (
        train_forest(df, SAMPLE_KEY, params=SMALL_FOREST) for df in (samples, flaky_df)
    )
    assert baseline.fingerprint == retried.fingerprint


def test_oversampled_rows_are_cached_once_as_assembled_vectors(spark, monkeypatch):
    samples = make_noisy_df(spark, (4, 5, 6))
    cached_dfs = []
    original_persist = type(samples).persist

    def spy_persist(df):
        cached_dfs.append(df)
        return original_persist(df)

    monkeypatch.setattr(type(samples), "persist", spy_persist)
    with TrainingSet(samples, SAMPLE_KEY) as training_set:
        (cached_df,) = cached_dfs
        assert (
            cached_df.count(),
            training_set.rows.count(),
            training_set.n_fitted,
        ) == (600, 840, 840)
        assert dict(cached_df.dtypes)["features"] == "vector"
    assert not cached_df.is_cached


@pytest.mark.parametrize("oversample", [0, 0.4, 1])
def test_trees_match_mllib_fit_on_oversampled_rows(spark, oversample):
    samples = make_noisy_df(spark, (4, 5, 6))
    with TrainingSet(
        samples, SAMPLE_KEY, oversample=oversample, seed=7, partitions=3
    ) as training_set:
        forest = training_set.fit(RANDOM_SUBSETS)
    oversampled_df = training_set.rows.repartition(3, *SAMPLE_KEY).sortWithinPartitions(
        *SAMPLE_KEY
    )
    assembled_df = VectorAssembler(
        inputCols=list(WINE.features), outputCol="features"
    ).transform(oversampled_df)
    classifier = RandomForestClassifier(
        labelCol="quality", seed=7, **RANDOM_SUBSETS.to_mllib()
    )
    _, *tree_lines = classifier.fit(assembled_df).toDebugString.splitlines()
    assert forest.mllib_model.toDebugString.splitlines()[1:] == tree_lines


@pytest.mark.parametrize("size", [1, 2])
def test_forest_trained_on_tiny_table_can_predict(spark, size):
    samples = make_training_df(spark, [[*features(9.0 + n), 6] for n in range(size)])
    predictions = predict_with_scores(samples, train_forest(samples, SAMPLE_KEY))
    assert (
        collect_sorted_rows(predictions, "prediction", "probability")
        == [(6, 1.0)] * size
    )


@pytest.mark.parametrize("grades", [(0, 99), (6, 6)])
def test_labels_are_used_directly_as_class_indices(spark, grades):
    samples = [[*features(9.0 + i), grades[i]] for i in (0, 1) * 20]
    forest = train_forest(
        make_training_df(spark, samples), SAMPLE_KEY, params=SMALL_FOREST
    )
    assert forest.num_classes == grades[1] + 1
    nodes = forest.nodes.to_pylist()
    assert (
        tuple(
            reference_soft_vote(nodes, features(alcohol))[0] for alcohol in (9.0, 10.0)
        )
        == grades
    )


def test_fit_all_matches_direct_fit_for_each_candidate(spark):
    overrides = {}, {"max_depth": 1}, {"num_trees": 5}
    candidates = [replace(SMALL_FOREST, **override) for override in overrides]
    samples = make_training_df(spark, learnable_samples(200))
    with TrainingSet(samples, SAMPLE_KEY) as training_set:
        forests = training_set.fit_all(candidates)
    assert [forest.params for forest in forests] == candidates
    for forest, params in zip(forests, candidates):
        assert (
            forest.fingerprint
            == train_forest(samples, SAMPLE_KEY, params=params).fingerprint
        )


@pytest.mark.parametrize(
    "impurity, grades", [("gini", (4, 5, 6)), ("entropy", (3, 40, 97))]
)
def test_shared_levels_are_fitted_once_and_match_direct_fits(
    spark, grown, impurity, grades
):
    candidates = [
        replace(RANDOM_SUBSETS, max_depth=d, impurity=impurity) for d in (1, 9, 6)
    ]
    with TrainingSet(
        make_noisy_df(spark, grades), SAMPLE_KEY, partitions=3
    ) as training_set:
        forests = training_set.fit_all(candidates)
        assert grown == [candidates[1]]
        for forest, params in zip(forests, candidates):
            assert_same_forest(forest, training_set.fit(params))


def test_levels_exceeding_histogram_memory_are_not_shared(spark, grown, monkeypatch):
    for module in ("levels", "training"):
        monkeypatch.setattr(f"gradewood.operators.{module}.HISTOGRAM_MB", 1)
    candidates = [replace(RANDOM_SUBSETS, max_depth=depth) for depth in (2, 6, 7)]
    with TrainingSet(make_noisy_df(spark, range(25)), SAMPLE_KEY) as training_set:
        forests = training_set.fit_all(candidates)
        assert sorted(params.max_depth for params in grown) == [6, 7]
        for forest, params in zip(forests[:2], candidates):
            assert_same_forest(forest, training_set.fit(params))


def test_published_truncated_forest_matches_direct_fit(spark, tmp_path):
    candidates = [SMALL_FOREST, replace(SMALL_FOREST, max_depth=5)]
    with TrainingSet(make_noisy_df(spark, (4, 5, 6)), SAMPLE_KEY) as training_set:
        truncated = training_set.fit_all(candidates)[0]
        direct_fit = training_set.fit(SMALL_FOREST)
    store = ModelStore(spark, str(tmp_path))
    store.publish(truncated)
    assert_same_forest(store.load(), direct_fit)
    portable_model = RandomForestClassificationModel.load(store.portable_folder())
    _, *tree_lines = direct_fit.mllib_model.toDebugString.splitlines()
    assert portable_model.toDebugString.splitlines()[1:] == tree_lines


def test_deep_fit_caches_node_ids_only_if_they_fit_in_memory(spark, monkeypatch):
    deep_params = replace(RANDOM_SUBSETS, max_depth=8)
    with TrainingSet(make_noisy_df(spark, (4, 5, 6)), SAMPLE_KEY) as training_set:
        default_fit = training_set.fit(deep_params)
        monkeypatch.setattr(
            "gradewood.operators.training.cache_capacity", lambda _: 100_000
        )
        low_memory_fit = training_set.fit(deep_params)
    assert [
        forest.mllib_model.getCacheNodeIds() for forest in (default_fit, low_memory_fit)
    ] == [True, False]
    assert_same_forest(low_memory_fit, default_fit)


def test_size_check_rejects_potentially_oversized_forest():
    deep_params = replace(SMALL_FOREST, max_depth=30)
    deep_params.check_size(n_rows=100_000)
    with pytest.raises(ModelError, match="could grow"):
        deep_params.check_size(n_rows=10**9)


def test_rows_are_validated_before_fitting(spark):
    with pytest.raises(NoTrainingDataError):
        train_forest(make_training_df(spark, []), SAMPLE_KEY)
    dirty_rows = [
        [*features(), 5],
        [*features(NAN), 5],
        [*features(), 999],
        [*features(), None],
    ]
    with pytest.raises(RejectedDataError, match="3 training rows"):
        train_forest(make_training_df(spark, dirty_rows), SAMPLE_KEY)


def test_null_feature_is_rejected_before_vector_assembly(spark):
    with pytest.raises(RejectedDataError, match="1 training rows"):
        train_forest(
            make_training_df(spark, [[*features(), 5], [*features(None), 5]]),
            SAMPLE_KEY,
        )


def test_partition_size_stays_bounded_as_row_count_grows():
    assert get_partition_count(1) == 1
    assert all(
        10**e / get_partition_count(10**e) <= MAX_ROWS_PER_PARTITION for e in range(13)
    )


def test_fitted_trees_have_valid_structure_and_class_counts(spark, sample_data):
    nodes = [row.asDict() for row in training.fit_forest(spark, sample_data).collect()]
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    referenced_keys = [(tree_no, 0) for tree_no in range(30)]
    for node in (node for node in nodes if node["left_child"] >= 0):
        child_keys = [
            (node["tree_no"], node[side]) for side in ("left_child", "right_child")
        ]
        counts = zip(*(nodes_by_key[key]["class_counts"] for key in child_keys))
        assert node["class_counts"] == [left + right for left, right in counts]
        referenced_keys += child_keys
    assert sorted(referenced_keys) == sorted(nodes_by_key)
    assert len({node["threshold"] for node in nodes if node["node_no"] == 0}) > 1

    valid_df = usable_rows(read_table(spark, sample_data, "training_samples"))
    samples = collect_sorted_rows(valid_df, *WINE.columns)
    assert {len(node["class_counts"]) for node in nodes} == {
        max(row[-1] for row in samples) + 1
    }
    assert (
        accuracy_gain_over_majority(
            [(row[-1], reference_soft_vote(nodes, row)[0]) for row in samples]
        )
        >= 0.1
    )


def test_training_job_reports_reconcile_with_input_line_counts(
    spark, sample_data, tmp_path
):
    summary = training.train_and_publish_model(
        spark, sample_data, str(tmp_path)
    ).first()
    n_valid = count_lines(sample_data, "training_lines")
    n_rejected = count_lines(sample_data, "training_lines", "fault IS NOT NULL")
    assert summary[:5] == (n_valid, n_rejected, n_valid + round(0.4 * n_valid), 30, 11)
    assert summary.depth == load_forest(spark, f"{tmp_path}/model").depth == 6
    assert summary.accuracy > 0.6

    report_names = "quarantine", "preview", "profile"
    reports = {name: Table(spark, f"{tmp_path}/{name}").read() for name in report_names}
    assert (reports["quarantine"].count(), reports["preview"].count()) == (
        n_rejected,
        20,
    )
    assert (
        collect_sorted_rows(reports["profile"], "n_values")
        == [(summary.n_fitted,)] * 12
    )


def test_release_scores_validation_and_test_datasets(spark, sample_data, tmp_path):
    predictions = training.train_validate_test_release(
        spark, sample_data, str(tmp_path)
    )
    valid_csv = "fault IS NULL AND ends_with(object_key, '.csv')"
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/metrics").read(), "dataset", "n_rows"
    ) == [
        ("test", count_lines(sample_data, "test_lines", valid_csv)),
        ("validation", count_lines(sample_data, "validation_lines")),
    ]
    for dataset in ("test", "validation"):
        assert accuracy_gain(predictions.filter(col("dataset") == dataset)) >= 0.1


def test_release_resumes_only_interrupted_runs_with_same_inputs(
    spark, tmp_path, monkeypatch
):
    def fake_train_and_publish(spark, source, model, output, notes, **_):
        fit_calls.append(notes)
        ModelStore(spark, model).publish_nodes(
            "", WINE, SMALL_FOREST, nodes, notes=notes
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def release_retrains(n_lines=20, interrupt=True, **overrides):
        rows = number_lines("a.csv", HEADER, *learnable_lines(n_lines))
        sources = [create_local_df(spark, rows, SCHEMAS["training_lines"])] * 3
        n_fits_before = len(fit_calls)
        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            if interrupt:
                patch.setattr(release, "run_together", raise_interrupt)
            locations = f"{tmp_path}/model", str(tmp_path)
            release.release_model(spark, *sources, *locations, resume=True, **overrides)
        return len(fit_calls) > n_fits_before

    forest = train_forest(
        make_training_df(spark, learnable_samples(20)), SAMPLE_KEY, params=SMALL_FOREST
    )
    fit_calls, nodes = [], forest.node_frame(spark)
    monkeypatch.setattr(release, "train_and_publish", fake_train_and_publish)
    assert release_retrains() and not release_retrains(interrupt=False)
    assert release_retrains() and not release_retrains()
    assert (
        release_retrains(21)
        and release_retrains(21, seed=1)
        and release_retrains(21, seed=1, params=SMALL_FOREST)
    )


def test_portable_model_predictions_match_scoring_jobs(spark, sample_data):
    predictions = training.publish_portable_model(spark, sample_data)
    valid_df = usable_rows(read_table(spark, sample_data, "validation_samples"))
    assert (
        predictions.filter("prediction = portable_prediction").count()
        == valid_df.count()
    )
    assert accuracy_gain(predictions) >= 0.1


def test_portable_model_predicts_non_contiguous_labels(spark, tmp_path):
    samples = make_training_df(
        spark, [[*features(9.0 + i), (3, 97)[i]] for i in (0, 1) * 20]
    )
    predictions = train.train_portable(
        samples, samples, SAMPLE_KEY, str(tmp_path), params=SMALL_FOREST
    )
    assert collect_sorted_rows(predictions.drop("sample_id").distinct()) == [
        (3, 3, 3),
        (97, 97, 97),
    ]


def test_retraining_combines_training_files_and_uploads(spark, sample_data):
    predictions = training.retrain_with_uploads(spark, sample_data)
    n_combined = sum(
        count_lines(sample_data, relation)
        for relation in ("training_lines", duckdb_sql.ACCEPTED_LINES)
    )
    expected = [(n_combined + round(0.4 * n_combined),)] * count_lines(
        sample_data, "validation_lines"
    )
    assert collect_sorted_rows(predictions, "n_fitted") == expected
    assert accuracy_gain(predictions) >= 0.1


def test_grid_search_saves_best_candidate(spark, sample_data, tmp_path):
    trials = training.tune_forest_on_holdout(
        spark, sample_data, str(tmp_path)
    ).collect()
    assert len({trial[:3] for trial in trials}) == 8
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.n_correct == max(trial.n_correct for trial in trials)
    assert all(
        trial.micro_f1 == trial.n_correct / trial.n_rows > 0.55 for trial in trials
    )
    params = load_forest(spark, f"{tmp_path}/model").params
    assert (params.num_trees, params.max_depth, params.impurity) == best[:3]


def test_tuning_breaks_ties_by_simplest_model_and_stops_on_plateau(spark, tmp_path):
    separable_df = make_training_df(
        spark, [[*features(9.0 + i), 5 + i] for i in (0, 1) * 30]
    )
    overrides = {"num_trees": 4}, {"max_depth": 4}, {"impurity": "entropy"}, {}
    candidates = [replace(SMALL_FOREST, **override) for override in overrides]
    grid_trials = tune.search_grid(
        separable_df, separable_df, SAMPLE_KEY, str(tmp_path), candidates=candidates
    )
    assert [trial.is_best for trial in grid_trials.collect()] == [
        False,
        False,
        False,
        True,
    ]

    depth_trials = tune.search_depth_with_early_stopping(
        separable_df, separable_df, SAMPLE_KEY, str(tmp_path), params=SMALL_FOREST
    )
    assert collect_sorted_rows(depth_trials, "max_depth", "micro_f1", "is_best") == [
        (2, 1, True),
        (4, 1, False),
    ]


def test_depth_search_continues_while_f1_improves(spark, sample_data, tmp_path):
    trials_df = training.deepen_forest_until_plateau(spark, sample_data, str(tmp_path))
    trials = sorted(trials_df.collect())
    gains = [
        current.micro_f1 - previous.micro_f1
        for previous, current in zip(trials, trials[1:])
    ]
    assert [trial.max_depth for trial in trials] == [2, 4, 6, 8, 10][: len(trials)]
    assert all(gain >= 0.01 for gain in gains[:-1])
    assert gains[-1] < 0.01 or len(trials) == 5
    best = max(trials, key=lambda trial: trial.n_correct)
    assert [trial for trial in trials if trial.is_best] == [best]
    assert load_forest(spark, f"{tmp_path}/model").params.max_depth == best.max_depth


def test_depth_search_fits_once_and_matches_direct_fit_scores(spark, grown, tmp_path):
    noisy_df = make_noisy_df(spark, (4, 5, 6))
    depths = (2, 4, 8)
    params = RANDOM_SUBSETS
    trials_df = tune.search_depth_with_early_stopping(
        noisy_df,
        noisy_df,
        SAMPLE_KEY,
        str(tmp_path),
        depths=depths,
        min_gain=-1,
        params=params,
    )
    assert grown == [replace(params, max_depth=8)]
    with TrainingSet(noisy_df, SAMPLE_KEY) as training_set:
        direct_fits = [
            training_set.fit(replace(params, max_depth=depth)) for depth in depths
        ]
    scores = collect_sorted_rows(
        compare_forests(noisy_df, direct_fits), "candidate", "n_correct"
    )
    assert collect_sorted_rows(trials_df, "max_depth", "n_correct") == [
        (depths[i], n) for i, n in scores
    ]


def test_forest_exceeding_lookahead_limit_is_fitted_lazily(spark, grown, monkeypatch):
    monkeypatch.setattr("gradewood.operators.training.MAX_NODES_AHEAD", 21)
    candidates = [replace(SMALL_FOREST, max_depth=depth) for depth in (1, 2, 3)]
    with TrainingSet(make_noisy_df(spark, (4, 5, 6)), SAMPLE_KEY) as training_set:
        steps = [
            (forest.params, grown[-1])
            for forest in training_set.fit_in_turn(candidates)
        ]
    assert steps == list(zip(candidates, [candidates[1], *candidates[1:]]))
    assert grown == candidates[1:]


def test_holdout_is_about_20_percent_and_accuracy_beats_baseline(spark, sample_data):
    predictions = training.holdout_split_train_score(spark, sample_data)
    n_valid = usable_rows(read_table(spark, sample_data, "training_samples")).count()
    assert predictions.count() == n_valid
    assert (
        abs(predictions.filter("held_out").count() - n_valid / 5)
        <= 3 * math.sqrt(n_valid) + 1
    )
    assert accuracy_gain(predictions.filter("held_out")) >= 0.1


def test_every_fold_beats_baseline_and_reports_metrics(spark, sample_data, tmp_path):
    predictions = training.cross_validate_forest(spark, sample_data, str(tmp_path))
    assert all(
        accuracy_gain(predictions.filter(col("fold") == fold)) >= 0.1
        for fold in range(3)
    )
    overall, *folds = collect_sorted_rows(
        Table(spark, f"{tmp_path}/metrics").read(), "fold", "n_rows"
    )
    assert (
        overall == (None, predictions.count()) == (None, sum(size for _, size in folds))
    )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    """Deep trees can memorise arbitrary labels, so high holdout accuracy would indicate leakage."""
    noise_df = make_training_df(
        spark, [[*row[:-1], n % 2] for n, row in enumerate(learnable_samples(400))]
    )
    deep_params = replace(SMALL_FOREST, num_trees=9, max_depth=14, max_bins=200)
    holdout_results = experiments.evaluate_on_holdout(
        noise_df, SAMPLE_KEY, str(tmp_path / "a"), params=deep_params
    )
    (_, train_accuracy), (_, holdout_accuracy) = collect_sorted_rows(
        holdout_results["metrics"], "held_out", "accuracy"
    )
    assert train_accuracy > 0.85 and holdout_accuracy < 0.68
    cv_results = experiments.cross_validate(
        noise_df, SAMPLE_KEY, str(tmp_path / "b"), params=deep_params, folds=2
    )
    assert all(
        accuracy < 0.65
        for (accuracy,) in collect_sorted_rows(cv_results["metrics"], "accuracy")
    )


def test_models_beat_baseline_with_and_without_oversampling(
    spark, sample_data, tmp_path
):
    predictions = training.compare_oversampling(spark, sample_data, str(tmp_path))
    n_correct_by_model = dict(
        collect_sorted_rows(
            Table(spark, f"{tmp_path}/metrics").read(), "model", "n_correct"
        )
    )
    for model in ("plain", "oversampled"):
        assert accuracy_gain(predictions, f"{model}_prediction") >= 0.1
        assert (
            n_correct_by_model[model]
            == predictions.filter(f"quality = {model}_prediction").count()
        )


def test_training_supports_arbitrary_numeric_tables(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "string(id) AS `row.id`",
        "float(id % 7) AS features",
        "if(id = 0, NULL, id) AS `size in mm`",
        "double(id DIV 100) AS label",
    )
    model_path = str(tmp_path / "model")
    feature_cols = ("size in mm", "features")
    tables = train.train_on_table(
        df,
        ["row.id"],
        feature_cols,
        "label",
        model_path,
        str(tmp_path),
        params=SMALL_FOREST,
    )
    assert tables["metrics"].first().accuracy > 0.95
    assert collect_sorted_rows(tables["quarantine"], "fault") == [("missing_feature",)]
    assert load_forest(spark, model_path).schema.features == feature_cols
