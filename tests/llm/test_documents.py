"""Tests for joining wide rows to narrow lookup tables."""

import pytest
from pyspark.sql.functions import col

from gradewood.llm.documents import sparse_lookup_join
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sieve_words", [1, 8])
def test_prefiltered_join_matches_regular_join(
    spark, as_if_huge, monkeypatch, how, sieve_words
):
    monkeypatch.setattr("gradewood.llm.documents.SIEVE_WORDS", sieve_words)
    input_df = spark.range(-500, 500).selectExpr(
        "id", "'mine' AS word", "'mine' AS `bits.a`"
    )
    lookup_df = spark.range(-700, 700, 7).selectExpr("id", "-id AS found")
    joined_df = sparse_lookup_join(input_df, col("id"), lookup_df, how)
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (sieve_words == 8)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        input_df.join(lookup_df, "id", how)
    )
