"""Tests for the token-counting automaton against reference WordPiece tokenization."""

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from gradewood.llm import queries
from gradewood.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from gradewood.llm.tokenizing import resolve_tokenizer_path
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from tests.llm.support import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=5)
)


def greedy_count(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            suffix_count = greedy_count(word[end:], vocabulary, "##")
            return 1 if end == len(word) else suffix_count and suffix_count + 1
    return 0


def library_counts(vocabulary):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = BertPreTokenizer()

    def compute_counts(text):
        encoding = tokenizer.encode(text or "")
        return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)

    return compute_counts


@given(st.sets(PIECES, max_size=40), st.lists(st.text("abc", max_size=12), min_size=20))
def test_automaton_counts_agree_with_greedy_longest_match(base_vocabulary, words):
    for vocabulary in (
        base_vocabulary,
        base_vocabulary | {"a", "b", "##a", "##b", "##c"},
    ):
        automaton = WordPieceAutomaton(vocabulary)
        assert list(map(automaton.count, words)) == [
            greedy_count(word, vocabulary) for word in words
        ]


def test_count_tokens_handles_edge_case_rows_and_very_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaab\non\n##e\n#\n,\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    get_expected_counts = library_counts(vocabulary)
    rows = [(None, "one,one ##a"), (None, "one,one ##a"), *enumerate(EDGE_CASE_TEXTS)]
    counts_df = count_tokens(
        add_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_DDL)), vocabulary
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, *get_expected_counts(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(documents(spark, ["a" * 10**6]), vocabulary)
    ) == [(0, 1, 10**6, 0)]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_word_piece_counts_report_matches_tokenizers_library(spark, sample_data):
    get_expected_counts = library_counts(
        read_vocabulary(resolve_tokenizer_path(queries.PIECE_VOCABULARY))
    )
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    report_rows = collect_sorted_rows(queries.word_piece_counts(spark, sample_data))
    assert report_rows == [
        (doc_id, *get_expected_counts(text)) for doc_id, text in rows
    ]
