"""Synthetic training examples for bootstrapping a model when no annotated data is available."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from gradewood.llm.arrays import bind
from gradewood.llm.pii.candidates import luhn_remainder
from gradewood.llm.spans import empty_spans, span

# Format placeholders: # is a random digit, % a hex digit and ? a letter. A trailing ! is a valid
# Luhn check digit and a trailing ~ an invalid one.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}

_NO_CUE = ("", "and then ", "see: ", "row 12 ", "she left a note, ")
_PHONE_CUE = ("call ", "phone: ", "tel. ", "my mobile is ", "fax ")
_CARD_CUE = ("card ", "card number: ", "visa ", "paid with ")
_ID_CUE = ("SSN ", "ssn: ", "social security no. ", "passport ")
_NON_PII_CUE = (
    "order ",
    "invoice no. ",
    "serial: ",
    "part ",
    "ISBN ",
    "build ",
    "ticket ",
)
_IDENTIFIER_PREFIXES = ("ref-", "img_", "items/", "SKU")
_SUFFIXES = ("", ".", " and so on", ", thanks", "\nNext line", " 17 times")

_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "+# (###) ###-####",
)
_DIGIT_FORMATS = (
    "#########",
    "##########",
    "############~",
    "###############~",
    "#### #### #### ###~",
)

# Each entry is (kind, value formats, prefixes). A kind of None marks negative (non-PII) examples.
_TEMPLATES = (
    (
        "email",
        (
            "???? [at] ?????? [dot] ???",
            "??.?????(at)????.??",
            "?????## (AT) ???.????.???",
        ),
        (*_NO_CUE, "mail ", "write to ", "contact: "),
    ),
    (
        "ip",
        (
            "2001:db8:%%%%:%%%%:%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%",
        ),
        (*_NO_CUE, "host ", "client ip "),
    ),
    (
        "card",
        ("4##############!", "5###.####.####.###!", "3#############!"),
        _NO_CUE + _CARD_CUE,
    ),
    ("card", ("4###############", "5### #### #### ####"), _CARD_CUE),
    ("phone", _PHONE_FORMATS, _NO_CUE + _PHONE_CUE),
    ("phone", ("##########", "### #######"), _PHONE_CUE),
    ("national_id", ("###-##-####",), _NO_CUE + _ID_CUE),
    ("national_id", ("#########", "### ## ####"), _ID_CUE),
    (
        None,
        (
            *_DIGIT_FORMATS,
            "1#:3#:4#",
            "#:##:##",
            "20##-0#-1#",
            "#.3##.#.###",
            "+#.##.#",
        ),
        _NO_CUE,
    ),
    (
        None,
        (*_DIGIT_FORMATS, "###-###-####", "###-##-####", "#.#.9##.##"),
        _NON_PII_CUE + _IDENTIFIER_PREFIXES,
    ),
    (
        None,
        ("1#:3#:4#", "20##-0#-1#", "#####", "## ###"),
        _PHONE_CUE + _CARD_CUE + _ID_CUE,
    ),
    (None, ("a::b", "add::face", "#::#", "%%:%%:%%"), _NO_CUE),
)


def starter_examples(spark: SparkSession, copies: int = 12) -> DataFrame:
    """Generate short sentences with synthetic PII or hard negatives, as `text` and `spans`."""
    templates = [
        {"kind": kind, "shape": value_format, "lead": prefix}
        for kind, value_formats, prefixes in _TEMPLATES
        for value_format in value_formats
        for prefix in prefixes
    ]
    template_array = from_json(
        lit(json.dumps(templates)),
        "array<struct<kind: string, shape: string, lead: string>>",
    )
    examples = spark.range(copies).select(
        col("id").cast("int").alias("copy"), inline(template_array)
    )
    generated_value = array_join(transform(split("shape", ""), _fill_placeholder), "")
    examples = examples.withColumn("value", bind(generated_value, _with_luhn_digit))
    suffix = lit(list(_SUFFIXES))[col("copy") % len(_SUFFIXES)]
    gold_span = span(col("kind"), length("lead"), length("lead") + length("value"))
    return examples.select(
        concat("lead", "value", suffix).alias("text"),
        when(isnotnull("kind"), array(gold_span))
        .otherwise(empty_spans())
        .alias("spans"),
    )


def _fill_placeholder(char: Column, position: Column) -> Column:
    hashed = F.hash("shape", "lead", "copy", position)
    replacements = [
        when(
            char == placeholder,
            substring(lit(alphabet), pmod(hashed, len(alphabet)) + 1, 1),
        )
        for placeholder, alphabet in _ALPHABETS.items()
    ]
    return coalesce(*replacements, char)


def _with_luhn_digit(value: Column) -> Column:
    check_digit = (10 - luhn_remainder(translate(value, "!~", "00"))) % 10
    digit = when(value.endswith("!"), check_digit).otherwise((check_digit + 1) % 10)
    return regexp_replace(value, lit("[!~]"), digit.cast("string"))
