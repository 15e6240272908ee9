"""Tests for batch job outputs and idempotency."""

import pytest
from pyspark.sql.functions import pmod

from gradewood.errors import RejectedDataError
from gradewood.jobs import evaluate, ingest
from gradewood.jobs.score import StoredPredictions
from gradewood.jobs.uploads import ScoredFiles, validate_and_score_uploads
from gradewood.operators import uploads
from gradewood.plans import ingestion, predictions, submissions
from gradewood.session import create_local_df
from gradewood.sources.catalog import SCHEMAS, read_table, read_uploads
from gradewood.sources.model_store import load_forest
from gradewood.sources.registry import ModelRegistry
from tests.odd_tables import INVALID_LINES
from tests.support import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    assert_matches_sql,
    features,
    make_line,
    collect_sorted_rows,
    write_file,
)


def test_upload_scoring_reports_every_upload_and_is_idempotent(
    spark, odd_data, tmp_path
):
    first_run, second_run = (
        validate_and_score_uploads(spark, odd_data, odd_data, str(tmp_path))
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run["scored"]) == collect_sorted_rows(
        second_run["scored"]
    )
    report = collect_sorted_rows(
        second_run["report"], "upload_id", "status", "micro_f1"
    )
    results = {upload_id: result for upload_id, *result in report}
    assert results[1] == ["scored", pytest.approx(5 / 6)]
    assert results[3] == ["scored", 0.0]
    assert [results[upload_id] for upload_id in (6, 8, 13, 9, 10, 11, 12)] == [
        [status, None]
        for status in (
            "faulty",
            "empty",
            "empty",
            "no_name",
            "no_name",
            "not_csv",
            "not_csv",
        )
    ]


def test_each_accepted_line_is_either_loaded_or_quarantined(spark, odd_data, tmp_path):
    tables = ingest.load_uploads(*read_uploads(spark, odd_data), str(tmp_path))
    loaded, rejected = (
        collect_sorted_rows(tables[n], *uploads.LINE_KEY)
        for n in ("samples", "quarantine")
    )
    all_keys = collect_sorted_rows(
        uploads.parse_accepted_lines(*read_uploads(spark, odd_data)), *uploads.LINE_KEY
    )
    assert rejected and sorted(loaded + rejected) == all_keys


def test_strict_jobs_reject_invalid_input(spark, odd_data, tmp_path):
    with pytest.raises(RejectedDataError, match="7 rows"):
        ingestion.assemble_feature_vectors(spark, odd_data, str(tmp_path), strict=True)
    lines_df = read_table(spark, odd_data, "validation_lines")
    with pytest.raises(RejectedDataError):
        evaluate.validate_model(spark, lines_df, odd_data, str(tmp_path), strict=True)
    with pytest.raises(RejectedDataError):
        predictions.score_unlabelled_files(spark, odd_data, str(tmp_path), strict=True)


@pytest.mark.parametrize(
    "query", [predictions.export_scored_csv, predictions.score_test_files]
)
def test_spark_csv_reader_sees_only_latest_export(
    spark, sample_data, odd_data, tmp_path, query
):
    query(spark, sample_data, str(tmp_path))
    latest_df = query(spark, odd_data, str(tmp_path))
    export_df = spark.read.csv(
        f"{tmp_path}/export", latest_df.schema, sep=";", header=True
    )
    assert collect_sorted_rows(export_df) == collect_sorted_rows(query(spark, odd_data))


def test_folder_validation_returns_metrics_and_input_reports(spark, odd_data, tmp_path):
    write_file(
        tmp_path / "in/a.csv",
        HEADER,
        *[make_line(5)] * 24,
        make_line(93),
        INVALID_LINES[0],
    )
    tables = evaluate.validate_model(
        spark, str(tmp_path / "in"), odd_data, str(tmp_path / "out")
    )
    assert collect_sorted_rows(tables.pop("metrics")) == [(25, 1, 24, 0.96, 0.96)]
    row_counts = {name: df.count() for name, df in tables.items()}
    assert row_counts == {
        "quarantine": 1,
        "profile": 12,
        "input_preview": 20,
        "prediction_preview": 20,
    }


def test_evaluate_files_reports_status_per_file(spark, odd_data, tmp_path):
    write_file(
        tmp_path / "in/sub/good.csv", HEADER, *[make_line(5)] * 30, *[make_line(6)] * 10
    )
    write_file(
        tmp_path / "in/faulty.csv", HEADER, make_line(), "", make_line(5.5), "junk"
    )
    write_file(tmp_path / "in/zero bytes.csv")
    write_file(tmp_path / "in/notes.txt", "junk", "junk")
    tables = evaluate.evaluate_files(
        spark, str(tmp_path / "in"), odd_data, str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        tables["files"], "object_key", "status", "first_bad_line", "micro_f1"
    ) == [
        ("faulty.csv", "faulty", 4, None),
        ("notes.txt", "not_csv", None, None),
        ("sub/good.csv", "scored", None, 0.75),
        ("zero bytes.csv", "empty", None, None),
    ]
    assert (
        collect_sorted_rows(tables["profile"], "object_key", "n_values")
        == [("sub/good.csv", 40)] * 12
    )
    assert collect_sorted_rows(tables["preview"], "line_no", "prediction") == [
        (n, 5) for n in range(2, 22)
    ]


def test_evaluate_files_handles_edge_case_file_names(spark, odd_data, tmp_path):
    for name in EDGE_CASE_FILE_NAMES:
        write_file(tmp_path / "in" / name, HEADER, make_line())
    tables = evaluate.evaluate_files(
        spark, str(tmp_path / "in"), odd_data, str(tmp_path / "out")
    )
    statuses = collect_sorted_rows(tables["files"], "object_key", "status")
    assert statuses == [(name, "scored") for name in EDGE_CASE_FILE_NAMES]


def test_merge_interrupted_before_claims_upsert_has_no_effect(
    spark, odd_data, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    scored_files = ScoredFiles(spark, str(tmp_path), load_forest(spark, odd_data))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(scored_files.claims, "upsert", raise_interrupt)
        scored_files.merge(*read_uploads(spark, odd_data))
    assert scored_files.read().isEmpty()
    scored_files.merge(*read_uploads(spark, odd_data))
    assert_matches_sql(
        scored_files.read(), submissions.LATEST_SCORED_FILES_SQL, odd_data
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 2, 1, 0)])
def test_merging_upload_batches_is_order_independent(spark, odd_data, tmp_path, order):
    uploads_df, lines_df = read_uploads(spark, odd_data)
    scored_files = ScoredFiles(spark, str(tmp_path), load_forest(spark, odd_data))
    for batch_id in order:
        scored_files.merge(
            uploads_df.filter(pmod("upload_id", 3) == batch_id), lines_df
        )
    assert_matches_sql(
        scored_files.read(), submissions.LATEST_SCORED_FILES_SQL, odd_data
    )


def test_rescore_returns_changed_predictions_and_is_idempotent(
    spark, odd_data, tmp_path
):
    registry = ModelRegistry(spark, odd_data)
    old_model, new_model = registry.load(registry.latest(2)).values()
    rows = [(alcohol, *features(float(alcohol)), 5) for alcohol in (9, 11, 12)]
    store = StoredPredictions(spark, str(tmp_path))
    store.fill(create_local_df(spark, rows, SCHEMAS["training_samples"]), old_model)
    assert store.rescore(old_model).isEmpty()

    for _ in range(2):
        changes = collect_sorted_rows(
            store.rescore(new_model), "sample_id", "old_prediction", "prediction"
        )
        assert changes == [(11, 5, 6), (12, 7, 6)]
    assert collect_sorted_rows(store.table.read(), "sample_id", "prediction") == [
        (9, 5),
        (11, 6),
        (12, 6),
    ]
    assert store.table.head().version == 2
