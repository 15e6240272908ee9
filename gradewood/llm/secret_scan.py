"""Incrementally scan all document versions for credentials, deduplicating by content.

Each text is a blob identified by its SHA-256. A ledger table records which rule versions each blob
has been scanned with, and their findings. A run scans only the missing (blob, rule version) pairs,
then joins the findings back to every row that contains the blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    map_from_arrays,
    pmod,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from gradewood.llm.arrays import sort_by
from gradewood.llm.documents import lookup_join, sparse_lookup_join, text_or_empty
from gradewood.llm.spans import find_matches, empty_spans, span
from gradewood.sources.scratch import ScratchDir, materialize
from gradewood.sources.tables import Table

LEDGER_SCHEMA = (
    "blob_id binary, rules array<string>, "
    "findings array<struct<rule: string, start: int, end: int>>"
)
# Salt the join key to spread rows with the same blob over up to this many groups.
NUM_SALTS = 4096


@dataclass(frozen=True)
class SecretRule:
    """A detection rule using Java regexes. A `pattern` match must contain an `accept` match."""

    kind: str
    pattern: str
    accept: str = ""

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule does."""
        digest = hashlib.sha256(f"{self.pattern}\0{self.accept}".encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        accept=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus PEM private keys, JWTs, bearer headers and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}+=*", accept="[0-9]"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    key: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    output: str = "secrets",
) -> DataFrame:
    """Update the ledger at `ledger_path` and add each row's secret spans as the column `output`.

    `versions` needs `text` and the `key` columns that identify a version, such as path and commit.
    Spans are sorted by start, then by the order of `rules`. The ledger never stores secret values,
    and an interrupted run leaves it unchanged.

    All rows and columns are preserved, including duplicates and rows with null keys, except that an
    existing `output` column is replaced. Null or empty text has no spans.
    """
    ledger = Table(versions.sparkSession, ledger_path, LEDGER_SCHEMA)
    blob_id = unhex(sha2(text_or_empty(), 256)).alias("blob_id")
    key_hash = xxhash64(*key)
    salted_key = struct(blob_id, pmod(key_hash, lit(NUM_SALTS)).alias("salt"))

    with ScratchDir(versions.sparkSession) as scratch:
        row_keys = versions.select(salted_key.alias("place"), key_hash.alias("holder"))
        salted_blobs = scratch.keep(
            row_keys.groupBy("place").agg(F.min("holder").alias("holder"))
        )
        unscanned = scratch.keep(
            _find_unscanned_blobs(salted_blobs, ledger.read(), rules)
        )
        if not unscanned.isEmpty():
            source_key = struct(blob_id, key_hash.alias("holder")).alias("source")
            texts = versions.select(source_key, text_or_empty().alias("text"))
            entries = _scan(
                lookup_join(texts, col("source"), unscanned, "inner"), rules
            )
            ledger.append(entries, batch_id=ledger.head().version)
        findings = _get_active_findings(ledger.read(), rules)
        matches = salted_blobs.join(findings, col("place.blob_id") == col("blob_id"))
        matches = materialize(matches.select("place", col("spans").alias(output)))

    joined = sparse_lookup_join(versions.drop(output), salted_key, matches, "left")
    return joined.withColumn(output, coalesce(output, empty_spans()))


def _find_unscanned_blobs(
    salted_blobs: DataFrame, entries: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return a `source` row key and the missing `rules` for each blob that needs scanning."""
    blobs = salted_blobs.groupBy("place.blob_id").agg(F.min("holder").alias("holder"))
    scanned = entries.groupBy("blob_id").agg(
        flatten(collect_set("rules")).alias("seen")
    )
    rule_versions = lit([rule.version for rule in rules])
    missing = coalesce(array_except(rule_versions, "seen"), rule_versions)
    return (
        blobs.join(scanned, "blob_id", "left")
        .select(struct("blob_id", "holder").alias("source"), missing.alias("rules"))
        .filter(size("rules") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with only the rule versions it lists and return the new ledger entries."""

    def is_accepted(match: Column) -> Column:
        return coalesce(
            *(
                when(match["name"] == r.version, match["value"].rlike(r.accept))
                for r in rules
            )
        )

    patterns = {rule.version: rule.pattern for rule in rules}
    matches = find_matches(
        col("text"), patterns, lambda name: array_contains("rules", name)
    )
    findings = transform(
        F.filter(matches, is_accepted),
        lambda match: struct(
            match["name"].alias("rule"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )
    return blobs.select(
        "source.blob_id", "rules", findings.alias("findings")
    ).distinct()


def _get_active_findings(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `spans` for each blob with findings, ignoring those from inactive rule versions."""
    rule_versions = lit([rule.version for rule in rules])
    kind_by_version = map_from_arrays(rule_versions, lit([rule.kind for rule in rules]))
    active = F.filter(
        flatten(collect_set("findings")),
        lambda x: array_contains(rule_versions, x["rule"]),
    )
    ordered = sort_by(
        active, lambda x: [x["start"], array_position(rule_versions, x["rule"])]
    )
    spans = transform(
        ordered, lambda x: span(kind_by_version[x["rule"]], x["start"], x["end"])
    )
    return (
        entries.filter(size("findings") > 0)
        .groupBy("blob_id")
        .agg(spans.alias("spans"))
    )
