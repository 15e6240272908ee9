"""End-to-end CLI tests, from input files to output tables."""

import pytest

from gradewood.cli import main
from gradewood.plans.submissions import SCORED_UPLOADS_SQL, UPLOAD_RESULTS_SQL
from gradewood.sources.model_store import load_forest
from gradewood.sources.tables import Table
from tests.odd_tables import UPLOADS
from tests.support import (
    HEADER,
    add_rows,
    assert_matches_sql,
    learnable_lines,
    learnable_samples,
    make_line,
    collect_sorted_rows,
    write_file,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_train_then_validate_test_score_and_stream(spark, tmp_path, run, capsys):
    def read_output(name):
        return Table(spark, f"{tmp_path}/{name}").read()

    write_file(tmp_path / "train/a.csv", HEADER, *learnable_lines(300, seed=1))
    write_file(tmp_path / "check/b.csv", HEADER, *learnable_lines(50, seed=2))
    write_file(
        tmp_path / "new/c.csv", HEADER, make_line(alcohol=13.0).rpartition(";")[0]
    )

    assert (
        run("train --input @train --model @model --output @trained --trees 9 --strict")
        == 0
    )
    assert "n_fitted" in capsys.readouterr().out
    assert run("validate --input @check --model @model --output @validated") == 0
    assert run("test --input @check/b.csv --model @model --output @tested") == 0
    assert run("stream files --input @check --model @model --output @watched") == 0
    table_names = "validated/metrics", "tested/files", "watched/results"
    (micro_f1,) = {read_output(name).first().micro_f1 for name in table_names}
    assert micro_f1 > 0.85

    assert run("score --input @new --model @model --output @scored --unlabelled") == 0
    export_df = spark.read.csv(f"{tmp_path}/scored/export", sep=";", header=True)
    assert collect_sorted_rows(export_df, "object_key", "prediction") == [
        ("c.csv", "7")
    ]


def test_tune_then_export_answer_and_rescore(spark, tmp_path, odd_data, run):
    add_rows(
        tmp_path,
        "training_samples",
        [(n, *s) for n, s in enumerate(learnable_samples(200))],
    )
    table_args = (
        "--training @training_samples.parquet --validation @training_samples.parquet"
    )
    assert (
        run(f"tune {table_args} --model @model --trees 4 --depth 1 5 --impurity gini")
        == 0
    )
    assert run("export-model --model @model --output @exported") == 0
    tuned_forest = load_forest(spark, f"{tmp_path}/exported")
    assert tuned_forest.params.max_depth == 5

    assert run(f"answer --input {odd_data} --model @exported --output @answers") == 0
    assert Table(spark, f"{tmp_path}/answers/report").read().count() == len(UPLOADS)
    assert run(f"rescore --table @answers/scored --model {odd_data}") == 0
    rescored_df = (
        Table(spark, f"{tmp_path}/answers/scored").read().drop("old_prediction")
    )
    assert_matches_sql(rescored_df, SCORED_UPLOADS_SQL, odd_data)
    report_df = Table(spark, f"{tmp_path}/answers/report").read()
    results_df = report_df.select(
        "upload_id", "file_name", "status", "n_rows", "n_correct", "micro_f1"
    )
    assert_matches_sql(results_df, UPLOAD_RESULTS_SQL, odd_data)

    write_file(tmp_path / "check.csv", HEADER, make_line())
    assert (
        run("validate-saved --input @check.csv --models @exported --output @saved") == 0
    )
    assert run("importance --input @training_samples.parquet --model @model") == 0


def test_named_query_writes_result_table(spark, tmp_path, odd_data, run):
    assert run(f"query grade_distribution --input {odd_data} --output @out") == 0
    assert (
        Table(spark, f"{tmp_path}/out/result").read().filter("is_majority").count() == 2
    )


def test_missing_input_or_model_exits_with_error_message(
    tmp_path, odd_data, run, capsys
):
    assert run(f"test --input @absent.csv --model {odd_data} --output @out") == 1
    assert "absent.csv does not exist" in capsys.readouterr().err
    write_file(tmp_path / "header only.csv", HEADER)
    assert run("validate --input @ --model @absent --output @out") == 1
    assert "there is no model" in capsys.readouterr().err
    assert run("train --input @ --model @model --output @out") == 1
    assert "no usable row" in capsys.readouterr().err
