"""Tokenize text on the executors with a tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradewood.llm.batches import slice_by_size

# Columns named `ids` store token ids as raw bytes of this dtype.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_SLICE = 512 * 1024
_MAX_CACHED_WORDS = 320_000
_MAX_CACHED_WORD_CHARS = 32

# A sequence of Latin or Cyrillic letters, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD = re.compile(
    r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u0400-\u0481]+"
)
_CLAUSE_PUNCTUATION = ",.;:!?"
# A byte-level vocabulary maps non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A serialized tokenizer and its end-of-document id. Executors do not need the source file."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, adding only a final `end_id`. Nulls are treated as empty."""
        end_token = np.array([self.end_id], ID_TYPE)
        for batch_slice in slice_by_size(pc.binary_length(texts), _BYTES_PER_SLICE):
            for ids in self._tokenizer.encode(texts[batch_slice].fill_null("")):
                yield np.concatenate((ids, end_token))

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return an `encode` function for use on the executors.

        Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        """
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            new_encoder = DocumentEncoder(broadcast.value["definition"], end_id)
            return broadcast.value.setdefault("encoder", new_encoder).encode(texts)

        return encode

    @cached_property
    def _tokenizer(self) -> _TextTokenizer:
        can_cache_words = _WordTokenizer.suits(json.loads(self.definition))
        return (_WordTokenizer if can_cache_words else _TextTokenizer)(self.definition)


class _TextTokenizer:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts.to_pylist()
        ]


class _WordTokenizer(_TextTokenizer):
    """Encodes each distinct word once with a byte-level tokenizer, which is several times faster.

    Texts are split only at boundaries that no token can span, so the token ids are unchanged.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

    @staticmethod
    def suits(spec: dict) -> bool:
        pre_tokenizer = spec["pre_tokenizer"] or {}
        return (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                all(
                    "!" <= char <= "~" and char not in _CLAUSE_PUNCTUATION
                    for char in token["content"]
                )
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                and not token["content"].isalpha()
                for token in spec["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        text_offsets, data = _get_offsets_and_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        # Frequent words are cached early, so evict the newest entries first.
        while len(self._known) > _MAX_CACHED_WORDS:
            self._known.popitem()
        get_cached = self._known.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.large_binary(),
        )
        id_offsets, id_bytes = _get_offsets_and_bytes(encoded.take(words.indices))
        split_indices = (
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            // ID_TYPE.itemsize
        )
        return np.split(id_bytes.view(ID_TYPE), split_indices)

    def _learn(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self._known[word] = packed
        return packed


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' offsets, rebased to 0, and their concatenated bytes."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the offsets that are guaranteed to be token boundaries.

    These occur before a space or line feed that follows a visible character, after a lone line
    feed, and between an ASCII letter and clause punctuation.
    """
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible_lead = (data >= 0xC3) & (data <= 0xDF)
    is_visible = (data > 0x20) & (data < 0x7F) | is_visible_lead
    is_visible[1:] |= is_visible_lead[:-1]
    is_line_feed = data == ord("\n")
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_clause_end = np.logical_or.reduce(
        [data == ord(char) for char in _CLAUSE_PUNCTUATION]
    )

    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data == ord(" ")) | is_line_feed)[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_boundary[1:-1] |= is_letter[:-1] & is_clause_end[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
