"""Tests for span offsets, prefix scans and redaction."""

import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from gradewood.llm.arrays import prefix_scan
from gradewood.llm.spans import SPANS_TYPE, find_matches, redact
from gradewood.session import create_local_df
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [list(range(n)) for n in (0, 1, 63, 64, 65, 128, 1000)]
    input_df = create_local_df(
        spark, [(values,) for values in arrays], "values array<int>"
    )
    prefix_sums = input_df.select(
        prefix_scan(col("values"), lit(7), lambda acc, x: acc + x)
    ).collect()
    assert [row[0] for row in prefix_sums] == [
        list(accumulate(values, initial=7)) for values in arrays
    ]


def test_match_offsets_use_code_points(spark):
    texts = ["", "12", "😀12 é345😀6", "x7 " * 20_000]
    matches_col = find_matches(col("text"), {"digits": "[0-9]+"}).alias("matches")
    for text, actual in documents(spark, texts).select("text", matches_col).collect():
        expected = [
            ("digits", *match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]
        assert list(map(tuple, actual)) == expected


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (None, [], None),
        ("clean", [], "clean"),
        ("😀abc﻿def", [("x", 1, 4)], "😀[X]﻿def"),
        (
            "0123456789",
            [("b", 3, 7), ("a", 1, 5), ("c", 2, 3), ("d", 7, 10)],
            "0[A][D]",
        ),
    ]
    input_df = create_local_df(
        spark, cases, f"text string, spans {SPANS_TYPE}, expected string"
    )
    redacted_df = input_df.withColumn("redacted", redact(col("text"), col("spans")))
    assert collect_sorted_rows(redacted_df, "text", "redacted") == collect_sorted_rows(
        input_df, "text", "expected"
    )
