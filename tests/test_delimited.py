"""Tests for reading and writing delimited files on disk."""

import gzip

import pytest

from gradewood.errors import InputNotFoundError, RejectedDataError
from gradewood.jobs.ingest import ingest_folder
from gradewood.jobs.inputs import parse_source
from gradewood.session import create_local_df
from gradewood.sources.delimited import DelimitedFiles, write_delimited
from gradewood.sources.scratch import ScratchDir
from tests.support import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    make_line,
    physical_plan,
    collect_sorted_rows,
    write_file,
)

# Synthetic header with unbalanced quotes.
MISQUOTED_HEADER = '\ufeff"""' + HEADER.replace(";", '"""";""""') + '""'


def test_ingest_reads_csv_files_with_any_header_or_line_ending(spark, tmp_path):
    input_dir = tmp_path / "in [1]"
    write_file(
        input_dir / "a b+c%20.csv",
        MISQUOTED_HEADER,
        make_line(5),
        "",
        make_line(5.5, ""),
        end="\r\n",
    )
    write_file(
        input_dir / "day=1/deep/blank header.csv",
        "",
        make_line(6),
        "junk",
        make_line(7, "\r9"),
    )
    write_file(input_dir / "upper.CSV", HEADER, make_line())
    write_file(input_dir / "old.csv.bak", HEADER, make_line())

    tables = ingest_folder(spark, input_dir.as_posix(), str(tmp_path / "out"))

    assert collect_sorted_rows(
        tables["samples"], "object_key", "line_no", "alcohol", "quality"
    ) == [
        ("a b+c%20.csv", 2, 9.0, 5.0),
        ("a b+c%20.csv", 4, None, 5.5),
        ("day=1/deep/blank header.csv", 2, 9.0, 6.0),
        ("day=1/deep/blank header.csv", 4, 9.0, 7.0),
    ]
    assert collect_sorted_rows(
        tables["quarantine"], "line_no", "fault", "line_text"
    ) == [(3, "wrong_width", "junk")]


@pytest.mark.parametrize("block_bytes", [1, 56, 1500])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr("gradewood.sources.delimited.BLOCK_BYTES", block_bytes)
    data = "\n".join(
        make_line(alcohol=n) if n % 7 else "" for n in range(1, 60)
    ).encode()
    files = {"a.csv": data, "b.csv": data + b"\n", "c.csv.gz": gzip.compress(data)}
    for name, content in (files | {".a.csv.crc": b"not\nsamples"}).items():
        (tmp_path / name).write_bytes(content)
    with ScratchDir(spark) as scratch:
        parsed_df = parse_source(scratch, f"file://{tmp_path}")
        actual = collect_sorted_rows(parsed_df, "object_key", "line_no", "alcohol")
    assert actual == [(name, n, n) for name in files for n in range(2, 60) if n % 7]


def test_ingest_handles_edge_case_file_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gradewood.sources.file_tasks.FOLDERS_PER_TASK", 1)
    for name in EDGE_CASE_FILE_NAMES:
        write_file(tmp_path / "in" / name, HEADER, make_line())
    tables = ingest_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True
    )
    assert collect_sorted_rows(tables["samples"], "object_key") == [
        (name,) for name in EDGE_CASE_FILE_NAMES
    ]


def test_lines_are_not_shuffled_after_read(spark, tmp_path):
    write_file(tmp_path / "a.csv", HEADER, make_line())
    files = DelimitedFiles(spark, str(tmp_path))
    with ScratchDir(spark) as scratch:
        plan = physical_plan(files.lines(files.listing(scratch)))
    assert (
        plan.index("MapInArrow") < plan.index("Exchange")
        and "LocalTableScan" not in plan
    )


@pytest.mark.parametrize("name", ["only.csv", "_b.csv", "lot 12:30.csv"])
def test_single_file_uses_file_name_as_object_key(spark, tmp_path, name):
    (tmp_path / name).write_text(f"{HEADER}\n{make_line()}")
    samples_df = ingest_folder(spark, str(tmp_path / name), str(tmp_path / "out"))[
        "samples"
    ]
    assert collect_sorted_rows(samples_df, "object_key", "line_no") == [(name, 2)]


def test_failed_strict_ingest_writes_only_quarantine_table(spark, tmp_path):
    write_file(tmp_path / "in/a.csv", HEADER, make_line(), make_line(alcohol="1d"))
    with pytest.raises(RejectedDataError, match="bad_number"):
        ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["quarantine"]


def test_missing_path_raises_but_empty_folder_does_not(spark, tmp_path):
    with pytest.raises(InputNotFoundError, match="absent"):
        ingest_folder(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    (tmp_path / "empty").mkdir()
    assert ingest_folder(spark, str(tmp_path / "empty"), str(tmp_path / "out"))[
        "samples"
    ].isEmpty()


def test_export_preserves_values_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (0.1 + 0.2, None),
        (5e-324, -1),
        (1.7976931348623157e308, 999),
        (5e-324, -1),
    ]
    export_dir = tmp_path / "export"
    write_delimited(
        create_local_df(spark, [(1.0, 1)], "x double, y int"), str(export_dir)
    )
    export_df = write_delimited(
        create_local_df(spark, rows, "x double, y int"), str(export_dir)
    )

    assert collect_sorted_rows(export_df) == sorted(rows)
    assert spark.read.csv(str(export_dir), sep=";", header=True).count() == len(rows)
    lines_per_file = [
        file.read_text().splitlines() for file in export_dir.rglob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"x;y"}
    assert sum(len(lines) - 1 for lines in lines_per_file) == len(rows)
    assert len(list((tmp_path / "_superseded").iterdir())) == 1
