"""Tests for line parsing. The malformed fields used here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewood import WINE, SampleSchema
from gradewood.operators import parsing
from gradewood.session import create_local_df
from tests.support import (
    HEADER,
    make_line,
    number_lines,
    reference_parse,
    collect_sorted_rows,
)

LINES_DDL = "file string, line_no bigint, line_text string"


def parse(spark, *lines, schema=WINE):
    return parsing.parse_lines(
        create_local_df(spark, number_lines("f", *lines), LINES_DDL), schema
    )


def assert_matches_reference_parser(spark, lines):
    for row in parse(spark, HEADER, *lines).collect():
        fault, values = reference_parse(row.line_text)
        assert row.fault == fault, row.line_text
        assert values is None or [row[name] for name in WINE.columns] == values


def test_skips_only_first_line_and_blank_lines(spark):
    parsed_df = parse(spark, make_line(), "", " \t\r", make_line(), HEADER, '"', "\x0b")
    assert collect_sorted_rows(parsed_df, "line_no", "fault") == [
        (4, None),
        (5, "bad_number"),
        (6, "wrong_width"),
        (7, "wrong_width"),
    ]


def test_numeric_cast_edge_cases_match_reference_parser(spark):
    fields = ["1d", "2.5f", "0x1p3", "Infinity", "-inf", "+NaN", "1e999", "1e-999"]
    fields += ["\x0c1", "1\x00"]
    fields += [
        "1\u2028",
        "1\x85",
        "\uff17",
        '1"2',
        "1 2",
        "1\r2",
        ".",
        "e",
        "-",
        "1e",
        '" nan "',
    ]
    lines = [make_line(alcohol=field) for field in fields] + [
        make_line(quality=field) for field in fields
    ]
    assert_matches_reference_parser(spark, lines)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text('0159.+-eE "\t\r;nNa', max_size=5), min_size=60, max_size=60))
def test_random_fields_match_reference_parser(spark, fields):
    lines = [
        make_line(**{column: field})
        for field in fields
        for column in ("acidity", "quality")
    ]
    assert_matches_reference_parser(spark, lines)


def test_reports_first_fault_and_its_leftmost_column(spark):
    parsed_df = parse(
        spark,
        HEADER,
        make_line(acidity="x") + ";",
        make_line(acidity="", alcohol="x", quality="y"),
        make_line(acidity="NaN", alcohol="", quality=5.5),
        make_line(quality=100),
        make_line(quality="99.0"),
    )
    rejected_df = parsing.rejected_lines(parsed_df)
    assert collect_sorted_rows(
        rejected_df, "line_no", "fault", "column_name", "n_fields"
    ) == [
        (2, "wrong_width", None, 13),
        (3, "bad_number", "alcohol", 12),
        (4, "missing_feature", "fixed_acidity", 12),
        (5, "bad_grade", "quality", 12),
    ]
    assert collect_sorted_rows(parsing.valid_samples(parsed_df), "quality") == [(99,)]


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_supports_custom_columns_and_delimiters(spark, delimiter):
    schema = SampleSchema(("a.b", "c d"), label=None, delimiter=delimiter)
    lines = [
        delimiter.join(fields) for fields in (("1", ' "2"'), ("", "2"), ("1", "2", "3"))
    ]
    parsed_df = parse(spark, "header", *lines, schema=schema)
    assert collect_sorted_rows(parsing.valid_samples(parsed_df, schema)) == [
        ("f", 2, 1.0, 2.0)
    ]
    assert collect_sorted_rows(
        parsing.rejected_lines(parsed_df, schema), "fault", "column_name"
    ) == [
        ("missing_feature", "a.b"),
        ("wrong_width", None),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ([],),
        (["a", "A"],),
        (["a"], "a"),
        (["Fault"],),
        (["a"], "y", "."),
        (["a"], "y", ""),
    ],
)
def test_rejects_ambiguous_schemas(arguments):
    with pytest.raises(ValueError):
        SampleSchema(*arguments)
