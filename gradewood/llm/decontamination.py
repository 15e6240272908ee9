"""Find benchmark items inside documents that may be thousands of times longer.

Jaccard similarity is uninformative at such a size ratio, so matching uses *containment*: the
fraction of an item's word shingles that appear in a document.

1. Items are bucketed by size, in powers of two. An item's MinHash signature is its k smallest
   shingle hashes, where k is one more than the number of missing shingles allowed for the largest
   item in its bucket. A document that contains an item therefore always overlaps its signature,
   so there are no false negatives.
2. A document's sketch is its shingle hashes up to the maximum signature hash of the buckets
   whose items it is large enough to contain.
3. Candidate pairs with enough signature overlap are verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from gradewood.llm.arrays import bind
from gradewood.llm.documents import (
    join_skewed_groups,
    sparse_lookup_join,
    row_key,
    extract_words,
)
from gradewood.sources.scratch import ScratchDir, materialize

DEFAULT_SHINGLE_WORDS = 5
DEFAULT_CONTAINMENT = 0.8
# Shingles found in more items than this are boilerplate and used in signatures only as a last
# resort. Otherwise, every document containing one would be paired with all of those items.
MAX_ITEMS_PER_SHINGLE = 8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = DEFAULT_CONTAINMENT,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Return every (document, benchmark item) pair that meets the `containment` threshold.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `item_id`, `n_shared`,
    `n_shingles` and `containment`. Case and punctuation are ignored. A text shorter than
    `shingle_words` forms a single shingle, so such an item matches only a document with exactly
    those words; a text without words matches nothing. Duplicate rows count once, rows that share
    only an id (or a null id) are evaluated separately, and other columns are ignored.
    """
    return _find_containment_matches(
        documents, benchmark, containment, shingle_words
    ).select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        "n_shared",
        "n_shingles",
        (col("n_shared") / col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = DEFAULT_CONTAINMENT,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    matches = _find_containment_matches(
        documents, benchmark, containment, shingle_words
    )
    return sparse_lookup_join(documents, row_key(), matches.select("doc"), "left_anti")


def _find_containment_matches(
    documents: DataFrame, benchmark: DataFrame, containment: float, shingle_words: int
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    texts = documents.select(row_key().alias("doc"), "text")
    shingle = explode(
        array_distinct(
            _build_shingles(shingle_words, lambda words: concat_ws(" ", words))
        )
    )
    with ScratchDir(documents.sparkSession) as scratch:
        items = benchmark.select(
            row_key("item_id").alias("item"), shingle.alias("shingle")
        )
        n_shingles = count("*").over(Window.partitionBy("item"))
        items = scratch.keep(items.distinct().withColumn("n_shingles", n_shingles))
        signatures = scratch.keep(_build_signatures(items, containment))
        candidate_pairs = scratch.keep(
            _find_candidate_pairs(texts, signatures, containment, shingle_words)
        )

        candidate_docs = sparse_lookup_join(
            texts, col("doc"), candidate_pairs.select("doc"), "left_semi"
        )
        doc_shingles = candidate_docs.select("doc", shingle.alias("shingle"))
        doc_shingles = sparse_lookup_join(
            doc_shingles, col("shingle"), items.select("shingle"), "left_semi"
        ).distinct()
        return materialize(
            join_skewed_groups(candidate_pairs, "doc", items, "item")
            .join(doc_shingles, ["doc", "shingle"])
            .groupBy("doc", "item", "n_shingles")
            .agg(count("*").alias("n_shared"))
            .filter(
                col("n_shared")
                >= _min_required_shingles(col("n_shingles"), containment)
            )
        )


def _build_signatures(items: DataFrame, containment: float) -> DataFrame:
    """Return one row per item and `min_hash`, with the `min_hits` a matching document must have."""
    n_shingles = col("n_shingles")
    size_bound = F.pow(lit(2), ceil(log2(n_shingles))).cast("long")
    signature_length = least(
        n_shingles, size_bound - _min_required_shingles(size_bound, containment) + 1
    )
    boilerplate = (
        items.groupBy("shingle").count().filter(col("count") > MAX_ITEMS_PER_SHINGLE)
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "min_hash"))
    return (
        items.join(boilerplate, "shingle", "left")
        .withColumn("min_hash", xxhash64(split("shingle", " ")))
        .withColumn("rank", rank)
        .filter(col("rank") <= signature_length)
        .select(
            "min_hash",
            "item",
            (
                signature_length
                - (n_shingles - _min_required_shingles(n_shingles, containment))
            ).alias("min_hits"),
            "n_shingles",
            size_bound.alias("size_bound"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, containment: float, shingle_words: int
) -> DataFrame:
    """Return (`doc`, `item`) pairs with at least `min_hits` sketch hashes in the signature."""
    size_buckets = signatures.groupBy("size_bound").agg(
        _min_required_shingles(F.min("n_shingles"), containment).alias("min_size"),
        F.max("min_hash").alias("ceiling"),
    )
    bucket_bounds = size_buckets.collect()

    def build_sketch(hashes: Column) -> Column:
        hash_limits = [
            when(size(hashes) >= row.min_size, row.ceiling) for row in bucket_bounds
        ]
        max_hash = array_max(array(*hash_limits).cast("array<long>"))
        return bind(
            max_hash, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )

    sketches = texts.select(
        "doc",
        explode(bind(_build_shingles(shingle_words, xxhash64), build_sketch)).alias(
            "hash"
        ),
    )
    signature_index = signatures.select("min_hash", "item", "min_hits")
    return (
        sparse_lookup_join(sketches, col("hash"), signature_index, "inner")
        .groupBy("doc", "item", "min_hits")
        .count()
        .filter(col("count") >= col("min_hits"))
        .select("doc", "item")
    )


def _build_shingles(shingle_words: int, encode: Callable[[Column], Column]) -> Column:
    """Apply `encode` to each word shingle. A text shorter than `shingle_words` is one shingle."""

    def encode_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        shingles = transform(
            starts, lambda start: encode(F.slice(words, start, shingle_words))
        )
        return when(size(words) > 0, shingles)

    return bind(extract_words(), encode_shingles)


def _min_required_shingles(n_shingles: Column, containment: float) -> Column:
    """Return the minimum shingle count that meets `containment`, ignoring floating-point error."""
    return greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
