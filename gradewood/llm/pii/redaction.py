"""Apply a span model to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat, lit, struct, transform

from gradewood.llm.arrays import bind, sort_by
from gradewood.llm.documents import text_or_empty
from gradewood.llm.pii.candidates import KINDS, find_pii_candidates
from gradewood.llm.pii.model import SpanModel
from gradewood.llm.spans import drop_nested_spans, redact


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the detected PII `spans` and the `redacted` text to each document.

    Each span has `kind`, `start`, `end` and `certain`; spans are sorted in `KINDS` order, then by
    start. Standard-format matches that pass validation are `certain` and always included. Other
    candidates are included if the model selects them and they are not nested in another span.

    All rows and columns are preserved, except that existing `spans` and `redacted` columns are
    overwritten. A null or empty text has no spans and is left unchanged.
    """

    def resolve_spans(spans: Column) -> Column:
        certain_spans = F.filter(spans, lambda span: ~span["doubtful"])
        predicted_spans = F.filter(
            drop_nested_spans(spans), lambda span: span["doubtful"]
        )
        sorted_spans = sort_by(
            concat(certain_spans, predicted_spans),
            lambda span: [
                array_position(lit(list(KINDS)), span["kind"]),
                span["start"],
            ],
        )
        return transform(
            sorted_spans,
            lambda span: struct(
                *_span_fields(span), (~span["doubtful"]).alias("certain")
            ),
        )

    selected = F.filter(
        find_pii_candidates(text_or_empty()),
        lambda span: span["certain"] | model.selects(span),
    )
    # Put `doubtful` first so that a certain span takes precedence over one with the same offsets.
    selected = transform(
        selected,
        lambda span: struct((~span["certain"]).alias("doubtful"), *_span_fields(span)),
    )
    annotated = documents.withColumn("spans", bind(selected, resolve_spans))
    return annotated.withColumn("redacted", redact(col("text"), col("spans")))


def _span_fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]
