"""Generate candidate PII spans and extract the features used to classify them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gradewood.llm.arrays import bind
from gradewood.llm.spans import substring_utf32, find_matches, encode_utf32

KINDS = ("email", "ip", "card", "phone", "national_id")

# The patterns use possessive quantifiers and are anchored to the start of a character run. The
# matches are the same, but this avoids quadratic time and stack overflows on long runs.
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

# Standard formats. A match that also passes validation for its kind is marked `certain`.
STANDARD_PATTERNS = {
    "email": _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser formats, keyed by `kind/format`. They overlap the standard ones and often match non-PII.
LOOSE_PATTERNS = {
    "email/spelled": _EMAIL_LOCAL_PART
    + r" ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++",
    "ip/v6": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
    "card/grouped": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
    "phone/local": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})"
    r"[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    "national_id/nine": r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
}
# A pattern can only match texts that pass its prefilter. Unlisted patterns require a digit.
_PREFILTER_PATTERNS = {"email": "@", "email/spelled": r"[\[(]", "ip/v6": ":"}

# Context keywords that typically precede PII or non-PII numbers, respectively.
_PII_CUES = (
    r"(?i)\b(?:e-?mail|mail|write|contact|ip|host|client|card|visa|paid|"
    r"phone|tel|call|mobile|fax|ssn|social|passport)\b"
)
_NON_PII_CUES = (
    r"(?i)\b(?:order|invoice|serial|part|isbn|version|build|total|time|ticket)\b"
)
_CONTEXT_CHARS = 24
_MIN_CHARS = 5


def find_pii_candidates(text: Column) -> Column:
    """Return an array of (`kind`, `start`, `end`, `certain`, `features`). Spans may overlap."""

    def build_candidates(matches: Column) -> Column:
        # Most texts have no matches, so skip UTF-32 encoding for those.
        utf32_text = when(size(matches) > 0, encode_utf32(text))
        return bind(
            utf32_text,
            lambda encoded: transform(
                matches, lambda match: _build_candidate(match, encoded)
            ),
        )

    def match_patterns(has_digit: Column) -> Column:
        return find_matches(
            text,
            STANDARD_PATTERNS | LOOSE_PATTERNS,
            lambda name: (
                text.rlike(_PREFILTER_PATTERNS[name])
                if name in _PREFILTER_PATTERNS
                else has_digit
            ),
        )

    all_matches = bind(text.rlike("[0-9]"), match_patterns)
    return bind(
        F.filter(
            all_matches, lambda match: match["end"] - match["start"] >= _MIN_CHARS
        ),
        build_candidates,
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(char: Column, position: Column) -> Column:
        weighted = char.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _build_candidate(match: Column, utf32_text: Column) -> Column:
    value = match["value"]
    start = match["start"]
    end = match["end"]
    kind = substring_index(match["name"], "/", 1)
    is_standard = match["name"] == kind
    is_valid = _passes_validation(kind, value)
    left_context = substring_utf32(utf32_text, start - _CONTEXT_CHARS, start)
    right_context = substring_utf32(utf32_text, end, end + _CONTEXT_CHARS)
    features = [
        *(kind == name for name in KINDS),
        is_standard,
        is_valid,
        end - start,
        *(
            regexp_count(value, lit(char_class))
            for char_class in ("[0-9]", "[A-Za-z]", "[ .:-]", "[(+]")
        ),
        left_context.rlike(r"[\p{L}\p{N}][-/_]?\z"),
        right_context.rlike(r"\A[-/_.]?[\p{L}\p{N}]"),
        left_context.rlike(_PII_CUES),
        left_context.rlike(_NON_PII_CUES),
    ]
    return struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        (is_standard & is_valid).alias("certain"),
        array(*(feature.cast("double") for feature in features)).alias("features"),
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    n_digits = regexp_count(value, lit("[0-9]"))
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(kind == "ip", has_valid_octets.eqNullSafe(True))
        .when(kind == "card", n_digits.between(13, 19) & (luhn_remainder(value) == 0))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )
