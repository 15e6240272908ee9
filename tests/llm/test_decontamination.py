"""Tests for benchmark decontamination against a brute-force all-pairs reference."""

import re

import pytest

from gradewood.llm import queries
from gradewood.llm.decontamination import drop_contaminated, find_contamination
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from tests.llm.support import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    replace_word,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_DDL = "item_id long, text string"
BOILERPLATE = "which of the following is the best answer"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_overlaps(rows, items, threshold=0.8):
    doc_shingles, item_shingles = (
        [(key, shingles(text)) for key, text in set(side)] for side in (rows, items)
    )
    pairs = [
        (doc_id, item_id, len(a & b), len(b))
        for doc_id, a in doc_shingles
        for item_id, b in item_shingles
        if b
    ]
    return sorted(pair for pair in pairs if pair[2] / pair[3] >= threshold)


@pytest.mark.parametrize("share", [0.8, 0.35])
def test_find_contamination_matches_brute_force(spark, either_join, share):
    texts = [generate_text(size, size) for size in (5, 6, 9, 14, 20, 29, 37, 68, 300)]
    texts += [f"{BOILERPLATE} {generate_text(n % 3 * 4, n)}" for n in range(12)]
    items = list(enumerate([*texts, None, "", "two words"]))
    contaminated_texts = [
        f"{generate_text(200, n)} {variant} {generate_text(50, -n)}"
        for n, text in enumerate(texts)
        for variant in (
            text.upper().replace(" ", "!! "),
            replace_word(text, 0),
            replace_word(text, len(text.split()) // 2),
            text[: len(text) // 2] * 5,
        )
    ]
    rows = list(
        enumerate(
            [
                *contaminated_texts,
                *EDGE_CASE_TEXTS,
                f"{generate_text(60_000, 1)} {texts[3]}",
            ]
        )
    )
    matches_df = find_contamination(
        create_local_df(spark, rows + rows[:9], DOCUMENTS_DDL),
        add_conflicting_columns(
            create_local_df(spark, items + items[:4], BENCHMARK_DDL)
        ),
        share,
    )
    assert collect_sorted_rows(matches_df.drop("containment")) == brute_force_overlaps(
        rows, items, share
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, either_join):
    benchmark_text = generate_text(20, 1)
    clean_rows = [(1, "fine"), (None, "fine too"), (2, None), (2, None)]
    input_df = create_local_df(
        spark,
        [(1, benchmark_text), (None, f"so {benchmark_text}"), *clean_rows],
        DOCUMENTS_DDL,
    )
    result_df = drop_contaminated(
        add_conflicting_columns(input_df),
        create_local_df(spark, [(None, benchmark_text)], BENCHMARK_DDL),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        add_conflicting_columns(create_local_df(spark, clean_rows, DOCUMENTS_DDL))
    )


def test_finds_all_matches_for_high_frequency_benchmark_item(spark, either_join):
    benchmark_text = generate_text(20, 1)
    texts = [
        f"{generate_text(10, n + 2)} {benchmark_text if n % 4 else ''}"
        for n in range(400)
    ]
    benchmark_df = create_local_df(spark, [(7, benchmark_text)], BENCHMARK_DDL)
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (n, 7) for n in range(400) if n % 4
    ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    benchmark_df = create_local_df(spark, [(1, generate_text(9, 1))], BENCHMARK_DDL)
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert find_contamination(
        documents(spark, [generate_text(9, 1)]), benchmark_df.limit(0)
    ).isEmpty()


def test_benchmark_leaks_report_matches_brute_force(spark, sample_data):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    expected = brute_force_overlaps(
        rows, collect_sorted_rows(read_table(spark, sample_data, "benchmark"))
    )
    report_df = queries.benchmark_leaks(spark, sample_data)
    assert collect_sorted_rows(report_df.drop("containment")) == expected != []
