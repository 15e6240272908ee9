"""Tests for SimHash fingerprints, edges and duplicate groups against a brute-force reference."""

import random

import pytest
import xxhash

from gradewood.llm import queries, simhash
from gradewood.llm.components import connected_components
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from gradewood.sources.scratch import ScratchDir
from tests.llm.support import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    replace_word,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=3):
    """Group keys into connected components, linking fingerprints within the Hamming radius."""
    groups = []
    for key, fingerprint in fingerprints.items():
        neighbors = {
            other
            for other in fingerprints
            if (fingerprint ^ fingerprints[other]).bit_count() <= radius
        }
        groups_to_merge = [group for group in groups if group & neighbors]
        groups = [group for group in groups if group not in groups_to_merge] + [
            {key}.union(*groups_to_merge)
        ]
    return sorted(map(sorted, groups))


def expected_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints)
    return sorted(
        (key, fingerprints[key], group[0]) for group in groups for key in group
    )


def get_group_members(components_df):
    groups = {}
    for node, component in components_df.collect():
        groups.setdefault(component, []).append(node % 2**64)
    return sorted(map(sorted, groups.values()))


def test_near_duplicate_groups_match_brute_force(spark, either_join):
    original = generate_text(300, 1)
    revisions = [generate_text(400, 2)]
    for position in range(0, 400, 20):
        revisions.append(replace_word(revisions[-1], position))
    texts = [
        original.upper(),
        *[original] * 20,
        *revisions,
        *EDGE_CASE_TEXTS,
        generate_text(70_000, 3),
    ]
    groups_df = simhash.near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in collect_sorted_rows(groups_df)
    ]
    assert unsigned_rows == expected_groups(enumerate(texts))


@pytest.mark.parametrize(
    "radius, slice_rows", [(0, 9999), (3, 9999), (3, 150), (5, 9999)]
)
def test_edges_preserve_connectivity_across_tiles_cells_and_slices(
    spark, monkeypatch, radius, slice_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", 700)
    monkeypatch.setattr(simhash, "MAX_SLICE_ROWS", slice_rows)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < 1300:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in set(fingerprints)]
    with ScratchDir(spark) as scratch:
        edges_df = simhash.build_fingerprint_edges(
            create_local_df(spark, signed_rows, "fingerprint long"), radius, scratch
        )
        actual = get_group_members(connected_components(edges_df, scratch))
    expected = reference_groups({value: value for value in fingerprints}, radius)
    assert actual == [group for group in expected if len(group) > 1]


def test_block_masks_scale_with_corpus_size_without_false_negatives():
    rng = random.Random(0)
    for n_rows, n_masks in ((10**6, 4), (10**10, 10), (10**12, 20)):
        masks = simhash.block_masks(n_rows, 3)
        assert len(masks) == n_masks
        for _ in range(500):
            difference = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(difference & mask == 0 for mask in masks)


def test_path_and_star_graphs_each_form_one_component(spark, either_join):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(1000, 1300)]
        + [(500, 500)]
    )
    with ScratchDir(spark) as scratch:
        components_df = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        )
        assert get_group_members(components_df) == [
            list(range(151)),
            list(range(999, 1300)),
        ]


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    a, b, c, d = (generate_text(50, seed) for seed in range(4))
    retained_rows = [(1, a), (1, b), (None, c), (9, d), (4, None)]
    duplicate_rows = [(1, a), (2, a), (None, c), (None, d), (5, ""), (6, " ")]
    input_df = add_conflicting_columns(
        create_local_df(spark, duplicate_rows + retained_rows, DOCUMENTS_DDL)
    )
    expected_df = add_conflicting_columns(
        create_local_df(spark, retained_rows, DOCUMENTS_DDL)
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(input_df)
    ) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_simhash_groups_report_formats_fingerprints_as_hex(spark, sample_data):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_data)) == expected
