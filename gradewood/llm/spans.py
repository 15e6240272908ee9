"""Find, extract and redact text spans in linear time using Spark built-in functions.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code points, end-exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from gradewood.llm.arrays import bind, prefix_scan, sort_by

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(kind: Column, start: Column, end: Column) -> Column:
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def find_matches(
    text: Column,
    patterns: Mapping[str, str],
    is_enabled: Callable[[str], Column] | None = None,
) -> Column:
    """Return each pattern's leftmost non-overlapping matches as `name`, `start`, `end`, `value`.

    Matches of different patterns may overlap. Patterns must not match the empty string. A pattern
    is skipped for rows where `is_enabled(name)` is false.
    """

    def search(name: str, pattern: str) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0)
        values = when(is_enabled(name), values) if is_enabled else values
        return struct(
            lit(name).alias("name"),
            lit(pattern).alias("pattern"),
            values.alias("values"),
        )

    def add_offsets(result: Column) -> Column:
        # Spark does not return match offsets, so derive them from cumulative gap and match lengths.
        lengths = zip_with(
            split(text, result["pattern"]),
            result["values"],
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = prefix_scan(lengths, lit(0), lambda acc, length: acc + length)
        return zip_with(
            result["values"],
            F.slice(ends, 2, size(result["values"])),
            lambda value, end: struct(
                result["name"].alias("name"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    results = array(*(search(name, pattern) for name, pattern in patterns.items()))
    non_empty = F.filter(results, lambda result: size(result["values"]) > 0)
    return flatten(transform(non_empty, add_offsets))


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that `substring_utf32` can slice it without scanning."""
    return encode(make_valid_utf8(text), "UTF-32")


def substring_utf32(encoded_text: Column, start: Column, end: Column) -> Column:
    """Return code points [`start`, `end`) of text from `encode_utf32`, clamped to its bounds."""
    start = greatest(start, lit(0))
    byte_slice = substring(encoded_text, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another and sort by start. For identical ranges, keep the first."""

    def filter_outermost(ordered: Column) -> Column:
        max_ends = prefix_scan(
            ordered["end"], lit(0), lambda acc, end: greatest(acc, end)
        )
        return bind(
            max_ends,
            lambda max_ends: F.filter(ordered, lambda x, i: x["end"] > max_ends[i]),
        )

    return bind(sort_by(spans, lambda x: [x["start"], -x["end"]]), filter_outermost)


def redact(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with `[KIND]`, using the kind of its first span.

    Text with no spans is returned unchanged, even if it is null.
    """

    def replace_spans(outer_spans: Column, encoded_text: Column) -> Column:
        def render_segment(current_span: Column, i: Column) -> Column:
            prev_end = coalesce(get(outer_spans, i - 1)["end"], lit(0))
            placeholder = concat(lit("["), upper(current_span["kind"]), lit("]"))
            gap = substring_utf32(encoded_text, prev_end, current_span["start"])
            return when(current_span["start"] >= prev_end, concat(gap, placeholder))

        suffix = substring_utf32(
            encoded_text, element_at(outer_spans, -1)["end"], F.length(text)
        )
        return concat(array_join(transform(outer_spans, render_segment), ""), suffix)

    def redact_if_needed(all_spans: Column) -> Column:
        redacted = bind(
            drop_nested_spans(all_spans),
            lambda outer: bind(
                encode_utf32(text), lambda encoded: replace_spans(outer, encoded)
            ),
        )
        return when(size(all_spans) > 0, redacted).otherwise(text)

    return bind(spans, redact_if_needed)


def describe(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
