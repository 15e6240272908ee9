"""Tests for tokenization and the write/read round trip of seekable token files."""

import io
import zlib
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gradewood.llm import queries
from gradewood.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from gradewood.llm.token_files import TokenFiles
from gradewood.llm.tokenizing import ID_TYPE, DocumentEncoder, resolve_tokenizer_path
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

FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85  aéЖ×😀7.,'",
    "'s",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = (
    st.none() | st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


def expected_rows(rows, plain_ids):
    encoded = [np.array([*plain_ids(text), 2], ID_TYPE) for _, text in rows]
    start_offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, ids.tobytes())
        for row, start, ids in zip(rows, start_offsets, encoded)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Mixed  CASE,\nand more"
    (ids,) = DocumentEncoder.from_file(path, 9).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 9]


def test_writes_all_rows_sorted_by_doc_id(spark, tmp_path, encoder, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(60)),
        generate_text(500_000, 1),
    ]
    rows = [(None, "no id"), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    token_files = TokenFiles(spark, str(tmp_path / "a b"))
    shuffled_df = add_conflicting_columns(
        create_local_df(spark, rows[::-1], DOCUMENTS_DDL)
    ).repartition(3)
    token_files.write(shuffled_df, encoder, tokens_per_file=900)

    expected = expected_rows(rows, plain_ids)
    assert collect_sorted_rows(token_files.read()) == expected
    paths = sorted((tmp_path / "a b/frames").iterdir())
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in paths))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(paths) > 4 and decompressed == b"".join(ids for *_, ids in expected)


def test_reads_only_requested_frames(spark, tmp_path, encoder, plain_ids):
    rows = list(enumerate(generate_text(200, seed) for seed in range(3)))
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(create_local_df(spark, rows, DOCUMENTS_DDL), encoder)
    # Deliberately corrupt the first document's frame.
    path = min((tmp_path / "frames").iterdir())
    path.write_bytes(path.read_bytes()[:40] + b"????" + path.read_bytes()[44:])

    requested_ids_df = create_local_df(
        spark, [(2,), (2,), (None,), (99,)], "doc_id long"
    )
    assert (
        collect_sorted_rows(token_files.read(requested_ids_df))
        == expected_rows(rows, plain_ids)[2:]
    )
    with pytest.raises(PythonException, match="frame 0 of .* is damaged"):
        token_files.read().collect()


def test_detects_checksum_mismatch_and_truncated_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    writer.add(b"abcd")
    writer.finish()
    assert FrameReader(stream, "whole").frame(0) == b"abcd"
    with pytest.raises(CorruptFileError, match="damaged"):
        FrameReader(
            io.BytesIO(stream.getvalue().replace(b"abcd", b"abce")), "changed"
        ).frame(0)
    for size in (3, -1):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(stream.getvalue()[:size]), "cut")


def test_task_retry_after_partial_write_produces_complete_corpus(spark, tmp_path):
    def encode(texts):
        for text in texts.to_pylist():
            if text == "last" and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield np.array([len(text)], ID_TYPE)

    token_files = TokenFiles(spark, str(tmp_path))
    flaky_encoder = SimpleNamespace(for_tasks=lambda _: encode)
    token_files.write(
        documents(spark, ["a"] * 40 + ["last"]), flaky_encoder, tokens_per_file=3
    )
    assert collect_sorted_rows(token_files.read(), "doc_id", "start") == [
        (n, n) for n in range(41)
    ]
    assert (
        len(list((tmp_path / "frames").iterdir())) > token_files.manifest.read().count()
    )


def test_rerun_overwrites_corpus_even_with_empty_input(spark, tmp_path, encoder):
    token_files = TokenFiles(spark, str(tmp_path))
    for texts in (["old", "older"], ["new"], []):
        token_files.write(documents(spark, texts), encoder)
        assert token_files.read().count() == len(texts)


def test_token_file_index_reports_offsets_lengths_and_checksums(
    spark, sample_data, plain_ids
):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.token_file_index(spark, sample_data)) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected_rows(rows, plain_ids)
    ]
