"""Tests for PII detection. All addresses and numbers are synthetic test data."""

import hashlib
import random
import re

import pytest

from gradewood.errors import NoTrainingDataError
from gradewood.llm import pii, queries
from gradewood.llm.spans import SPANS_TYPE
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from tests.llm.support import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows

CARD = "4111111111111111"


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(pii.starter_examples(spark))


def test_unambiguous_spans_match_reference_rules(spark, model):
    rng = random.Random(5)
    fragments = [
        *"@..-+_ (1a😀",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        CARD,
        "+1 555",
        "4111 1111 ",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)] + [
        "a@b.c_d@e.f"
    ]
    result_rows = pii.find_personal_data(documents(spark, texts), model).collect()
    assert {span.kind for row in result_rows for span in row.spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in result_rows:
        assert [span[:3] for span in row.spans if span.certain] == reference_spans(
            row.text
        )


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    expected = {
        "reach jo [at] example [dot] org today": "reach [EMAIL] today",
        "please call 2025550143 soon": "please call [PHONE] soon",
        "we are on (202) 555-0143.": "we are on [PHONE].",
        "it is 000-12-3456": "it is [NATIONAL_ID]",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        f"both 12 {CARD} 77": "both 12 [CARD] 77",
        "my card 4111111111111112": "my card [CARD]",
        "+1 (202) 555-0143 or jo@example.org": "[PHONE] or [EMAIL]",
    }
    non_pii_texts = [
        "order 2025550143 left",
        "at 12:30:45 on 2024-01-15",
        "version 2.0",
        "id 123456789",
    ]
    expected |= {text: text for text in non_pii_texts}
    result_df = pii.find_personal_data(documents(spark, list(expected)), model)
    assert dict(collect_sorted_rows(result_df, "text", "redacted")) == expected
    assert not re.search("Python|Exchange", physical_plan(result_df))


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = pii.starter_examples(spark, copies=16).subtract(
        pii.starter_examples(spark)
    )
    predictions_df = pii.find_personal_data(
        held_out_df.withColumnRenamed("spans", "gold"), model
    )
    outcomes = collect_sorted_rows(
        predictions_df.selectExpr("size(gold) > 0", "size(spans) > 0")
    )
    true_positives = outcomes.count((True, True))
    assert true_positives > 0.93 * (true_positives + outcomes.count((True, False)))
    assert true_positives > 0.90 * (true_positives + outcomes.count((False, True)))


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    input_df = add_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_DDL))
    unchanged_df = pii.find_personal_data(input_df, model).filter(
        "size(spans) = 0 AND text <=> redacted"
    )
    assert collect_sorted_rows(
        unchanged_df.drop("spans", "redacted")
    ) == collect_sorted_rows(input_df)

    long_prefix = f"{'a' * 200_000} {'1' * 200_000} x "
    result_row = pii.find_personal_data(
        documents(spark, [long_prefix + "a@b.co " * 5000]), model
    ).first()
    assert result_row.redacted == long_prefix + "[EMAIL] " * 5000
    assert pii.find_personal_data(documents(spark, []), model).isEmpty()


def test_fit_raises_without_ambiguous_spans(spark):
    with pytest.raises(NoTrainingDataError):
        pii.fit_span_model(
            create_local_df(spark, [(None, None)], f"text string, spans {SPANS_TYPE}")
        )


def test_personal_data_report_hashes_and_counts_unambiguous_spans(spark, sample_data):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_data, "documents"), "doc_id", "text"
        )
    )
    report_rows = queries.personal_data_report(spark, sample_data).collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(texts) and any(
        r.spans for r in report_rows
    )
    for row in report_rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
