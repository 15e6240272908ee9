"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are compared exactly, tile by tile, using XOR and popcount. Tiles are ordered
by popcount, and tile pairs whose popcounts differ by more than the radius are skipped. To keep the
work linear, comparisons run within hash buckets (cells) of bounded size: fingerprints within the
radius match on some bit blocks, so they share at least one cell.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from gradewood.llm.batches import small_batches
from gradewood.llm.components import connected_components
from gradewood.llm.documents import (
    join_skewed_groups,
    lookup_join,
    sparse_lookup_join,
    row_key,
    unused_column_name,
    text_or_empty,
)
from gradewood.sources.scratch import ScratchDir, materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_RADIUS = 3
HASH_SEED = 42
TILE_ROWS = 256
CELL_ROWS = 4096
# Skewed cells are split into slices of this size, and each pair of slices is processed separately.
MAX_SLICE_ROWS = 16_384

_SHINGLES_PER_BATCH = 65_536


def fingerprint(shingle_words: int = DEFAULT_SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count every
    time. Text shorter than a shingle forms a single shingle, and text with no words hashes to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        hashes = [
            _compute_simhash(text.as_py().lower().split(), shingle_words)
            for text in texts
        ]
        return pa.array(hashes, pa.int64())

    return arrow_udf(simhash, "long")(text_or_empty().cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    radius: int = DEFAULT_RADIUS,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints that differ in at most `radius` bits are connected, and `component_id` is the
    smallest id in the row's connected component. Null and blank texts have fingerprint zero and are
    grouped like any other. Each input row, including duplicates, produces one output row. Null ids
    sort last. Other columns are ignored.
    """
    return _assign_duplicate_groups(documents, radius, shingle_words).select(
        col("doc.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    radius: int = DEFAULT_RADIUS,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken arbitrarily.
    """
    duplicates = materialize(
        _assign_duplicate_groups(documents, radius, shingle_words)
        .groupBy("doc", (col("doc") == col("first")).alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    unique_rows = sparse_lookup_join(
        documents, row_key(), duplicates.select("doc"), "left_anti"
    )
    tied_keys = duplicates.filter("is_first").select("doc")
    if tied_keys.isEmpty():
        return unique_rows
    key = unused_column_name(documents)
    tied_rows = sparse_lookup_join(
        documents, row_key(), tied_keys, "left_semi"
    ).withColumn(key, row_key())
    return unique_rows.union(tied_rows.dropDuplicates([key]).drop(key))


def _assign_duplicate_groups(
    documents: DataFrame, radius: int, shingle_words: int
) -> DataFrame:
    """Return each row's key (`doc`), `fingerprint`, and its group's canonical row key (`first`)."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    with ScratchDir(documents.sparkSession) as scratch:
        fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
        with small_batches(documents.sparkSession):
            rows = scratch.keep(
                documents.select(row_key().alias("doc"), fingerprint_col)
            )
        min_key = F.min(struct(isnull("doc.id").alias("unnamed"), "doc")).alias(
            "lowest"
        )
        fingerprints = scratch.keep(rows.groupBy("fingerprint").agg(min_key))

        edges = build_fingerprint_edges(
            fingerprints.select("fingerprint"), radius, scratch
        )
        labels = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = fingerprints.join(labels, "fingerprint", "left")
        labelled = labelled.withColumn(
            "component", coalesce("component", "fingerprint")
        )
        labelled = scratch.keep(labelled)

        canonical = labelled.groupBy("component").agg(
            F.min("lowest")["doc"].alias("first")
        )
        canonical = join_skewed_groups(
            labelled, "fingerprint", scratch.keep(canonical), "component"
        )
        canonical = scratch.keep(canonical.select("fingerprint", "first"))
        return materialize(join_skewed_groups(rows, "doc", canonical, "fingerprint"))


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, scratch: ScratchDir
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each near-duplicate group of the distinct `fingerprints`."""
    n_rows = fingerprints.count()
    n_cells = max(1, math.ceil(n_rows / CELL_ROWS))
    cells = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_cells)) + i * n_cells
        for i, mask in enumerate(block_masks(n_rows, radius))
    ]
    bucketed = fingerprints.select("fingerprint", explode(array(*cells)).alias("cell"))
    skewed_cells = bucketed.groupBy("cell").agg(
        ceil(count("*") / MAX_SLICE_ROWS).alias("n_slices")
    )
    skewed_cells = scratch.keep(skewed_cells.filter("n_slices > 1"))

    n_slices = coalesce("n_slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    all_slices = sequence(lit(0), n_slices - 1)
    paired_slices = F.filter(
        all_slices, lambda other: (other != slice_id) | (n_slices == 1)
    )

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        return _build_spanning_edges(cell["fingerprint"].to_numpy(), radius)

    return (
        lookup_join(bucketed, col("cell"), skewed_cells, "left")
        .select(
            "fingerprint",
            "cell",
            slice_id.alias("own"),
            explode(paired_slices).alias("partner"),
        )
        .select(
            "fingerprint", "cell", sort_array(array("own", "partner")).alias("slices")
        )
        .groupBy("cell", "slices")
        .applyInArrow(build_cell_edges, "a long, b long")
    )


def block_masks(n_rows: int, radius: int) -> list[int]:
    """Return signed bitmasks such that two fingerprints within the radius match under at least one.

    More blocks give wider masks and smaller cells, but more masks. The block count with the fewest
    estimated comparisons is used.
    """

    def estimate_comparisons(n_blocks: int) -> float:
        mask_bits = 64 * (n_blocks - radius) / n_blocks
        return math.comb(n_blocks, radius) * max(CELL_ROWS, n_rows / 2**mask_bits)

    n_blocks = min(range(radius + 1, 65), key=estimate_comparisons)
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _build_spanning_edges(signed: np.ndarray, radius: int) -> pa.Table:
    """Compare a cell's fingerprints and connect each to its component's root within the cell."""
    signed = signed[np.lexsort((signed, np.bitwise_count(signed.view(np.uint64))))]
    bits = signed.view(np.uint64)
    popcounts = np.bitwise_count(bits)
    roots = np.arange(len(bits))
    for left in range(0, len(bits), TILE_ROWS):
        tile = bits[left : left + TILE_ROWS]
        scan_end = np.searchsorted(
            popcounts, popcounts[left + len(tile) - 1] + radius, "right"
        )
        for right in range(left, scan_end, TILE_ROWS):
            within_radius = (
                np.bitwise_count(tile[:, None] ^ bits[right : right + TILE_ROWS])
                <= radius
            )
            if within_radius.any():
                rows, columns = np.nonzero(within_radius)
                _union_sets(roots, left + rows, right + columns)
    is_non_root = roots != np.arange(len(bits))
    return pa.table({"a": signed[is_non_root], "b": signed[roots[is_non_root]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles), ">u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
