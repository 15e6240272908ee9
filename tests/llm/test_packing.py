"""Tests for sequence packing plans and the document-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gradewood.llm import packing, queries
from gradewood.llm.tokenizing import ID_TYPE
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from tests.llm.support import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def get_sequence_lengths(chunks):
    """Return each sequence's length, asserting that chunks and sequence IDs are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_assigns_all_chunks_with_bounded_pattern_count(histogram):
    patterns = packing.plan_packing_patterns(histogram, 64)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * copies for length, copies in pattern.runs)
            <= 64
        )
        assigned_counts.update(
            {length: copies * pattern.count for length, copies in pattern.runs}
        )
    assert assigned_counts == Counter(histogram)
    assert len(patterns) <= 3 * len(histogram)


def test_plan_fills_shortest_pack_first_and_groups_equal_length_chunks():
    plan = packing.plan_packing_patterns({8: 1, 6: 1, 2: 1}, 10)
    assert {pattern.runs for pattern in plan} == {((8, 1),), ((6, 1), (2, 1))}
    assert packing.plan_packing_patterns({3: 7}, 10) == [
        (9, ((3, 3),), 2),
        (3, ((3, 1),), 1),
    ]


def test_packs_each_token_exactly_once(spark, either_join, encoder, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(80)),
        generate_text(20_000, 1),
    ]
    rows = [*enumerate(texts), *[(None, "no id")] * 9, (3, "one")]
    input_df = add_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_DDL))
    packed_df = packing.pack_documents(input_df, encoder, sequence_length=48)
    chunks = packed_df.collect()
    sequences = packing.assemble_sequences(packed_df, 7, 48).collect()

    lengths = get_sequence_lengths(chunks)
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences
    }
    assert all(
        sequence_tokens[key][n:] == [7] * (48 - n) and n <= 48
        for key, n in lengths.items()
    )
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            *sequence_tokens[chunk.sequence_id][chunk.offset :][: chunk.length],
        )
        for chunk in chunks
    )
    encoded = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(token_ids), *token_ids[start : start + 48])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 48)
    )
    assert collect_sorted_rows(
        packing.pack_documents(input_df.repartition(7), encoder, 48)
    ) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_chunks(spark, encoder):
    assert packing.pack_documents(documents(spark, []), encoder).isEmpty()


def test_packing_layout_covers_all_tokens_with_low_padding(
    spark, sample_data, plain_ids
):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    encoded = {
        doc_id: np.array([*plain_ids(text), 0], ID_TYPE) for doc_id, text in rows
    }
    chunks = queries.packing_layout(spark, sample_data).collect()
    token_counts = defaultdict(int)
    for chunk in sorted(chunks):
        assert chunk.start == token_counts[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            encoded[chunk.doc_id][chunk.start :][: chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert sum(token_counts.values()) > 0.96 * 1024 * len(get_sequence_lengths(chunks))
