"""Count WordPiece tokens per document in linear time, without materializing the tokens.

Greedy longest-match tokenization backtracks after each piece. A trie with failure links avoids
this: when a character cannot extend the match, the node stores how many pieces are completed and
which node to resume from (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gradewood.llm.documents import text_or_empty

CONTINUATION = "##"

# Words are split on whitespace. Each punctuation mark or ASCII symbol is a separate word.
_WORD = regex.compile(r"[^\p{White_Space}\p{P}$+<=>^`|~]+|\P{White_Space}")
_WORD_CACHE_SIZE = 200_000
_WORD_START, _CONTINUED, _DEAD_END = 0, 1, -1


class WordPieceAutomaton:
    """A WordPiece vocabulary trie with failure links. Continuation pieces start with `##`."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _CONTINUED])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                link = (
                    (_CONTINUED, 1)
                    if node in terminal_nodes
                    else self._link(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return a word's greedy longest-match piece count, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][char]
        while node not in (_CONTINUED, _DEAD_END):
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
        return n_pieces if node == _CONTINUED else 0

    def _insert(self, piece: str) -> int:
        node = _CONTINUED if piece.startswith(CONTINUATION) else _WORD_START
        for char in piece.removeprefix(CONTINUATION):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, char: str) -> tuple[int, int]:
        """Return the failure link and popped piece count for a non-terminal child node."""
        node = self._failure[parent]
        n_pieces = self._popped[parent]
        while node != _DEAD_END and char not in self._edges[node]:
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return (
            (_DEAD_END, 0) if node == _DEAD_END else (self._edges[node][char], n_pieces)
        )


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece `.model` file.

    SentencePiece marks word-initial pieces instead of continuation pieces, and allows any single
    character to start a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    converted = [
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    ]
    return sorted({*converted, *(piece for piece in pieces if len(piece) == 1)} - {""})


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_tokens` and `n_unknown`, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Word length is unlimited. Null or
    empty text has zero counts. Each input row produces one output row, regardless of its id. Other
    columns are ignored.
    """
    automaton = WordPieceAutomaton(vocabulary)
    fields = ("n_words", "n_tokens", "n_unknown")

    def count_pieces(texts: pa.Array) -> pa.Array:
        cached_count = lru_cache(_WORD_CACHE_SIZE)(automaton.count)
        totals = []
        for text in texts:
            piece_counts = list(map(cached_count, _WORD.findall(text.as_py())))
            n_unknown = piece_counts.count(0)
            totals.append((len(piece_counts), sum(piece_counts) + n_unknown, n_unknown))
        return pa.array(totals, pa.struct(dict.fromkeys(fields, pa.int64())))

    counts = arrow_udf(count_pieces, ", ".join(f"{name} long" for name in fields))(
        text_or_empty()
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
