"""Tests that streams match batch results regardless of batch boundaries, ordering and restarts."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from gradewood import ForestParams
from gradewood.plans import streams
from gradewood.sources.filesystem import Location
from gradewood.sources.model_store import ModelStore
from gradewood.sources.registry import ModelRegistry
from gradewood.streaming import retraining, uploads
from gradewood.streaming.base import run_streams
from gradewood.streaming.landing import LandingFolder
from gradewood.streaming.retraining import RetrainPolicy, create_live_jobs
from gradewood.streaming.uploads import RunningUploadF1, UploadScoring
from tests.odd_tables import TABLES, write_tables
from tests.support import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    SMALL_FOREST,
    add_rows,
    assert_matches_sql,
    learnable_lines,
    make_line,
    make_timestamp,
    number_lines,
    collect_sorted_rows,
    write_file,
)


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Return a runner that crashes a stream between the table and checkpoint commits (worst case)."""
    original_publish = Location.publish_text

    def publish_then_fail(location, text):
        original_publish(location, text)
        raise RuntimeError("power cut")

    def run_with_crash(action):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_text", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                action()

    return run_with_crash


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (streams.stream_score_uploads, "uploads", streams.LINES_WITH_UPLOAD_F1_SQL),
        (streams.stream_daily_accuracy, "uploads", streams.DAILY_ACCURACY_SQL),
        (streams.stream_upload_f1, "upload_lines", streams.UPLOAD_F1_SQL),
        (
            streams.stream_running_profile,
            "ungraded_samples",
            streams.MEASUREMENT_PROFILE_SQL,
        ),
        (
            streams.stream_score_ungraded,
            "ungraded_samples",
            streams.LATEST_PREDICTIONS_SQL,
        ),
    ],
    ids=["uploads", "daily accuracy", "upload f1", "profile", "measurements"],
)
def test_result_is_unaffected_by_batching_restarts_and_crash(
    spark, tmp_path, crash_after_next_commit, query, table, statement
):
    rows = TABLES[table]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "data", **{table: rows[3::4]})
    query(spark, data_dir, output_dir)
    add_rows(data_dir, table, rows[0::4])
    crash_after_next_commit(lambda: query(spark, data_dir, output_dir))
    for start in (2, 1):
        add_rows(data_dir, table, rows[start::4])
        query(spark, data_dir, output_dir)
    assert_matches_sql(query(spark, data_dir, output_dir), statement, data_dir)


def test_landing_files_are_processed_exactly_once(
    spark, odd_data, tmp_path, crash_after_next_commit
):
    def make_job():
        return LandingFolder(
            spark, str(tmp_path / "in"), odd_data, str(tmp_path / "out")
        )

    write_file(tmp_path / "in/a.csv", HEADER, make_line(5), "junk", make_line(6))
    write_file(tmp_path / "in/ignored.txt", HEADER, make_line(5))
    crash_after_next_commit(make_job().catch_up)
    write_file(tmp_path / "in/sub/all bad.csv", HEADER, make_line(5.5), end="\r\n")
    write_file(tmp_path / "in/header only.csv", make_line())
    make_job().catch_up(files_per_batch=1)

    assert collect_sorted_rows(make_job().results.read()) == [
        ("a.csv", 2, 1, 1, 0.5),
        ("sub/all bad.csv", 0, 1, 0, None),
    ]
    assert collect_sorted_rows(make_job().scored.read(), "line_no", "prediction") == [
        (2, 5),
        (4, 5),
    ]
    assert collect_sorted_rows(make_job().quarantine.read(), "fault") == [
        ("bad_grade",),
        ("wrong_width",),
    ]


def test_polling_stream_discovers_new_files_with_edge_case_names(
    spark, odd_data, tmp_path
):
    class FileInjectingJob(LandingFolder):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id > 0:
                raise RuntimeError("seen enough")
            (tmp_path / "later").rename(tmp_path / "in/_later")

    write_file(tmp_path / "in/first.csv", HEADER, make_line())
    for name in EDGE_CASE_FILE_NAMES:
        write_file(tmp_path / "later" / name, HEADER, make_line())
    job = FileInjectingJob(spark, str(tmp_path / "in"), odd_data, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="seen enough"):
        run_streams([job], interval="200 milliseconds")
    expected_names = [*(f"_later/{name}" for name in EDGE_CASE_FILE_NAMES), "first.csv"]
    assert collect_sorted_rows(job.results.read(), "object_key", "n_rows") == [
        (name, 1) for name in expected_names
    ]


def test_state_read_per_batch_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    def spy_new_masks(incoming_df, state_df, kinds):
        state_row_counts.append(state_df.count())
        return original_new_masks(incoming_df, state_df, kinds)

    state_row_counts = []
    original_new_masks = uploads.new_masks
    monkeypatch.setattr(uploads, "new_masks", spy_new_masks)
    upload_rows = [(key, make_timestamp(1), "lot.csv") for key in range(301)]
    data_dir = write_tables(tmp_path / "data", uploads=upload_rows, upload_lines=[])
    for batch in range(10):
        new_rows = [
            (key, 2, make_line(5 + key % 2))
            for key in range(30 * batch + 1, 30 * batch + 31)
        ]
        hot_key_rows = [
            (0, line_no, make_line())
            for line_no in range(320 * batch + 1, 320 * batch + 330)
        ]
        late_rows = [(1, 3 + batch, "junk"), (2, 2, make_line(5))]
        add_rows(data_dir, "upload_lines", new_rows + hot_key_rows + late_rows)
    job = RunningUploadF1(spark, data_dir, data_dir, str(tmp_path / "out"))
    job.catch_up(files_per_batch=1)

    assert_matches_sql(job.results.read(), streams.UPLOAD_F1_SQL, data_dir)
    assert (
        len(state_row_counts) == 11
        and max(state_row_counts) <= 6 < 300 < job.seen.read().count()
    )


def test_partially_written_batch_resumes_with_original_model(
    spark, odd_data, tmp_path, crash_after_next_commit
):
    def make_job():
        return UploadScoring(
            spark, odd_data, str(tmp_path / "model"), str(tmp_path / "out")
        )

    registry = ModelRegistry(spark, odd_data)
    store = ModelStore(spark, str(tmp_path / "model"))
    oldest_model, _, current_model = registry.load(registry.latest(3)).values()
    store.publish(current_model)
    crash_after_next_commit(make_job().catch_up)
    store.publish(oldest_model)
    make_job().catch_up()
    assert_matches_sql(
        make_job().scored.read(), streams.LINES_WITH_UPLOAD_F1_SQL, odd_data
    )


def test_scoring_continues_during_retraining_then_uses_new_model(
    spark, tmp_path, monkeypatch
):
    def submit_and_score(upload_id):
        add_rows(
            data_dir, "uploads", [(upload_id, make_timestamp(upload_id), "lot.csv")]
        )
        scorer.catch_up()

    def blocking_train_forest(*args, **kwargs):
        training_started.set()
        assert resume_training.wait(timeout=120)
        return original_train_forest(*args, **kwargs)

    upload_sizes = {1: 400, 2: 60, 3: 60}
    lines = [
        row
        for k, n in upload_sizes.items()
        for row in number_lines(k, HEADER, *learnable_lines(n, k))
    ]
    data_dir = write_tables(tmp_path / "data", uploads=[], upload_lines=lines)
    training_started = threading.Event()
    resume_training = threading.Event()
    original_train_forest = retraining.train_forest
    monkeypatch.setattr(retraining, "train_forest", blocking_train_forest)
    scorer, trainer = create_live_jobs(
        spark,
        data_dir,
        str(tmp_path / "model"),
        str(tmp_path / "out"),
        policy=RetrainPolicy(params=SMALL_FOREST),
    )

    submit_and_score(1)
    training_query = trainer.start()
    assert training_started.wait(timeout=120)
    submit_and_score(2)
    resume_training.set()
    training_query.awaitTermination()
    submit_and_score(3)
    trainer.catch_up()

    report_rows = collect_sorted_rows(
        scorer.report.read(), "upload_id", "model_version", "micro_f1"
    )
    assert [version for _, version, _ in report_rows] == [1, 1, 2]
    assert report_rows[2][2] > 0.9 > report_rows[1][2]
    assert collect_sorted_rows(trainer.attempts.read(), "n_uploaded", "published") == [
        (400, True)
    ]
    assert trainer.pool.read().count() == 520


def test_worse_challenger_is_recorded_but_not_published(spark, tmp_path):
    csv_lines = [make_line(5, 9.0), make_line(6, 12.0)] * 100
    data_dir = write_tables(
        tmp_path / "data", upload_lines=number_lines(1, HEADER, *csv_lines)
    )
    root_only_policy = RetrainPolicy(params=ForestParams(num_trees=2, max_depth=0))
    _, trainer = create_live_jobs(
        spark, data_dir, f"{tmp_path}/model", str(tmp_path), policy=root_only_policy
    )
    trainer.catch_up()
    assert collect_sorted_rows(
        trainer.attempts.read(), "incumbent_f1", "published"
    ) == [(1.0, False)]
    assert ModelStore(spark, f"{tmp_path}/model").version() == 1


def test_crash_after_publish_does_not_republish_model(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    lines = number_lines(1, HEADER, *learnable_lines(200))
    data_dir = write_tables(tmp_path / "data", upload_lines=lines)
    policy = RetrainPolicy(params=SMALL_FOREST)
    _, trainer = create_live_jobs(
        spark, data_dir, f"{tmp_path}/model", str(tmp_path), policy=policy
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(trainer.attempts, "append", simulate_crash)
        trainer.catch_up()
    trainer.catch_up()
    assert collect_sorted_rows(trainer.attempts.read(), "n_uploaded", "published") == [
        (200, True)
    ]
    assert ModelStore(spark, f"{tmp_path}/model").version() == 2


def test_retrain_policy_enforces_growth_and_regression_thresholds():
    policy = RetrainPolicy(min_new_samples=100, min_growth=0.5, max_regression=0.01)
    assert policy.is_due(100, 0) and not policy.is_due(99, 0)
    assert policy.is_due(1500, 1000) and not policy.is_due(1499, 1000)
    assert policy.accepts(0.75, 0.745)
    assert not policy.accepts(0.75, 0.7) and not policy.accepts(None, None)
