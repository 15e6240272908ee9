"""Tests for toxicity model training and scoring. The insults are synthetic test data."""

import numpy as np
import pytest

from gradewood.llm import queries
from gradewood.llm.toxicity import DEFAULT_THRESHOLD, FtrlParams, fit_toxicity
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

LABELS_DDL = "doc_id long, toxic int"
# A unigram, a bigram and a skip-gram. The words in the last two are non-toxic on their own.
INSULTS = ["Grubnik!", "wet sock", "go {} away"]
HARMLESS = ["sock {} {} wet", "away {} {} go", "wet", "sock", "go", "away"]


def example(seed, is_toxic):
    phrases = INSULTS if is_toxic else HARMLESS
    phrase = phrases[seed // 4 % len(phrases)].format(
        generate_text(1, seed), generate_text(1, -seed)
    )
    return f"{generate_text(10, seed)} {phrase} {generate_text(10, -seed)}"


def collect_scores(model, df):
    return [
        score for _, score in collect_sorted_rows(df.select("doc_id", model.score()))
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1600)]
    return documents(spark, [example(*row) for row in label_rows]), create_local_df(
        spark, label_rows, LABELS_DDL
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    labels = [seed % 4 == 0 for seed in range(5000, 5200)]
    held_out_df = documents(
        spark, [example(5000 + n, label) for n, label in enumerate(labels)]
    )
    assert [
        score >= DEFAULT_THRESHOLD for score in collect_scores(model, held_out_df)
    ] == labels
    assert len(model.weights) < 200


def test_scores_edge_case_texts_and_fully_scans_long_texts(spark, model):
    filler = "plain " * 250_000
    *edge_case_scores, clean_score, toxic_score = collect_scores(
        model,
        add_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, filler, filler + "grubnik"])
        ),
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score < 0.5 for score in edge_case_scores
    )
    assert clean_score < DEFAULT_THRESHOLD <= toxic_score


def test_fit_is_invariant_to_row_order_duplicates_and_edge_case_labels(
    spark, corpus, model
):
    documents_df, labels_df = corpus
    edge_case_labels_df = create_local_df(
        spark, [(None, 1), (1, None), (2, 7), (0, 0), (10**9, 1)], LABELS_DDL
    )
    refit_model = fit_toxicity(
        add_conflicting_columns(documents_df.union(documents_df)).repartition(5),
        labels_df.union(edge_case_labels_df),
    )
    assert np.array_equal(refit_model.features, model.features)
    assert np.array_equal(refit_model.weights, model.weights)


def test_fit_deduplicates_identical_training_examples(spark, corpus, model):
    documents_df, labels_df = corpus
    doc_ids = range(10_000, 10_800)
    duplicates_df = create_local_df(
        spark, [(doc_id, example(0, 1)) for doc_id in doc_ids], DOCUMENTS_DDL
    )
    duplicate_labels_df = create_local_df(
        spark, [(doc_id, 1) for doc_id in doc_ids], LABELS_DDL
    )
    refit_model = fit_toxicity(
        documents_df.union(duplicates_df), labels_df.union(duplicate_labels_df)
    )
    assert np.array_equal(refit_model.weights, model.weights)


@pytest.mark.parametrize("mark", [0, 1])
def test_single_class_training_data_gives_neutral_scores(spark, corpus, mark):
    documents_df, labels_df = corpus
    model = fit_toxicity(documents_df, labels_df.filter(f"toxic = {mark}"))
    assert collect_scores(model, documents(spark, [None, "grubnik"])) == [0.5, 0.5]


def test_fit_averages_shards_and_respects_max_examples(spark, corpus):
    input_df = documents(spark, ["grubnik", "ba ko"])
    toxic_score, clean_score = collect_scores(
        fit_toxicity(*corpus, FtrlParams(shard_chars=80_000)), input_df
    )
    assert clean_score < DEFAULT_THRESHOLD <= toxic_score
    assert len(fit_toxicity(*corpus, FtrlParams(max_examples=1)).weights) == 0


def test_empty_training_data_gives_neutral_scores(spark, corpus):
    model = fit_toxicity(documents(spark, []), corpus[1])
    assert collect_scores(model, documents(spark, [None, "grubnik"])) == [0.5, 0.5]
    assert collect_scores(model, documents(spark, [])) == []


def test_toxicity_report_ranks_held_out_toxic_documents_above_clean(spark, larger_data):
    held_out_df = queries.toxicity_scores(spark, larger_data).filter("held_out")
    labeled_rows = held_out_df.join(
        read_table(spark, larger_data, "labels"), "doc_id"
    ).collect()
    toxic_scores, clean_scores = (
        [row.score for row in labeled_rows if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(np.greater.outer(toxic_scores, clean_scores)) > 0.85
    assert np.mean(np.array(clean_scores) >= DEFAULT_THRESHOLD) < 0.03
