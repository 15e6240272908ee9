"""Pack tokenized documents into fixed-length training sequences, shortest pack first.

Packing is planned from the histogram of chunk lengths alone, which has at most one entry per
length regardless of corpus size (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan allocates ranges of numbered slots to each length, and each
chunk is assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    xxhash64,
)

from gradewood.llm.batches import slice_by_size, small_batches
from gradewood.llm.tokenizing import ID_TYPE, DocumentEncoder
from gradewood.session import create_local_df
from gradewood.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 1024

_BYTES_PER_SLICE = 2 * 1024**2
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_id long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences: `runs` of (length, copies) totalling `used` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Plan the packing by assigning chunks, longest first, to the shortest pack if they fit.

    Chunks that fit in no existing pack go into new packs, each filled as far as possible. Each
    length splits at most one pattern and creates at most two, so `capacity` bounds the plan size.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(
        base: PackingPattern, length: int, copies: int, count: int
    ) -> None:
        if copies and count:
            runs = Counter(dict(base.runs)) + Counter({length: copies})
            extended = PackingPattern(
                base.used + length * copies, tuple(runs.items()), count
            )
            heapq.heappush(patterns, extended)

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            push_pattern(shortest, length, 1, n_assigned)
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        empty_pattern = PackingPattern(0, (), 0)
        chunks_per_pack = capacity // length
        push_pattern(
            empty_pattern, length, chunks_per_pack, remaining // chunks_per_pack
        )
        push_pattern(empty_pattern, length, remaining % chunks_per_pack, 1)
    return sorted(patterns, reverse=True)


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents into chunks of up to `sequence_length` tokens and assign them to sequences.

    Each chunk has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (bytes), their checksum `ids_crc32`, `sequence_id` (contiguous from 0) and `offset`. The result
    does not depend on input order or partitioning. Texts are tokenized once, eagerly, and the
    result reads only the materialized chunks.

    Every row is treated as a document, including duplicates and rows with a null id. A null or
    empty text yields only the end-of-document token. Other columns are ignored.
    """
    chunks = _split_documents(documents, encoder, sequence_length).withColumn(
        "ids_crc32", crc32("ids")
    )
    with small_batches(documents.sparkSession):
        chunks = materialize(chunks)
    histogram = dict(chunks.groupBy("length").count().collect())
    patterns = plan_packing_patterns(histogram, sequence_length)
    slots = create_local_df(
        documents.sparkSession, _slot_ranges(patterns), _SLOTS_SCHEMA
    )
    chunks_with_slots = _rank_within_length(chunks, histogram).join(
        broadcast(slots), "length"
    )
    return chunks_with_slots.filter("first_rank <= rank AND rank < end_rank").select(
        *chunks.columns,
        expr("first_id + (rank - first_rank) div copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate packed chunks into rows of `sequence_id`, `n_tokens`, `offsets` and padded `ids`."""
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", sequence_length * ID_TYPE.itemsize, padding)
    )


def _split_documents(
    documents: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    encode = encoder.for_tasks(documents.sparkSession)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        int_fields = dict.fromkeys(
            ("doc_id", "start", "length", "doc_tokens"), pa.int64()
        )
        schema = pa.schema(int_fields | {"ids": pa.binary()})
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), _BYTES_PER_SLICE
            ):
                chunks = []
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                for doc_id, token_ids in zip(doc_ids, encode(batch["text"][row_slice])):
                    for start in range(0, len(token_ids), max_length):
                        chunk = token_ids[start : start + max_length]
                        chunks.append(
                            (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
                        )
                yield pa.record_batch(list(zip(*chunks)), schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        tokenize_and_chunk, _PIECE_SCHEMA
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` among chunks of the same length.

    Lengths may be heavily skewed, so the n chunks of each length are ranked in sqrt(n) hash
    buckets. This keeps both the buckets and the cumulative sum over them small.
    """
    buckets = create_local_df(
        chunks.sparkSession,
        [(length, math.isqrt(n)) for length, n in histogram.items()],
        "length long, n_buckets long",
    )
    sort_columns = ["doc_id", "start", "doc_tokens", "ids_crc32"]
    bucket = pmod(xxhash64(*sort_columns), col("n_buckets"))
    bucketed = chunks.join(broadcast(buckets), "length").withColumn("bucket", bucket)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "bucket").count().withColumn("before", bucket_offset)
    )
    position = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy(*sort_columns))
        - 1
    )
    return (
        bucketed.withColumn("position", position)
        .join(offsets, ["length", "bucket"])
        .withColumn("rank", col("before") + col("position"))
    )


def _slot_ranges(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield (length, first_rank, end_rank, copies, first_id, first_offset) for each pattern run."""
    next_rank: Counter[int] = Counter()
    first_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.count
            yield length, first_rank, next_rank[length], copies, first_id, offset
            offset += length * copies
        first_id += pattern.count
