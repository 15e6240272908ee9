"""Tests for the five pipeline stages on a small corpus. The insult and credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from gradewood.llm.tokenizing import ID_TYPE
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from gradewood.sources.tables import Table
from tests.llm.support import DOCUMENTS_DDL, generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(30, 0)
TOXIC = [(n, f"{generate_text(20, n)} grubnik") for n in range(100, 160)]
CLEAN = [(n, generate_text(20, n)) for n in range(200, 400)] + [
    (None, generate_text(30, 1)),
    (1, None),
]
DUPLICATES = [(900, CLEAN[0][1]), CLEAN[1], (901, "")]
CONTAMINATED_DOC = (5, f"{generate_text(40_000, 2)} {BENCHMARK_ITEM}")
SECRET = (6, "my password=made.up.123 ok")
REDACTED = (6, "my [ASSIGN] ok")


def make_corpus(spark, rows):
    documents_df = create_local_df(spark, rows, DOCUMENTS_DDL)
    return add_conflicting_columns(
        documents_df.withColumn("n_chars", length("text").cast("long"))
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC)) for row in TOXIC + CLEAN]
    tables = {
        "documents": make_corpus(
            spark, [*TOXIC, *CLEAN, *DUPLICATES, CONTAMINATED_DOC, SECRET]
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name, given, kept",
    [
        ("toxicity", [*TOXIC, *CLEAN, *DUPLICATES], [*CLEAN, *DUPLICATES]),
        (
            "near_dedup",
            [*CLEAN, *DUPLICATES, CONTAMINATED_DOC],
            [*CLEAN, CONTAMINATED_DOC],
        ),
        (
            "decontamination",
            [*CLEAN, *DUPLICATES, CONTAMINATED_DOC],
            [*CLEAN, *DUPLICATES],
        ),
        (
            "secret_scan",
            [*CLEAN, *DUPLICATES, CONTAMINATED_DOC, SECRET],
            [*CLEAN, *DUPLICATES, CONTAMINATED_DOC, REDACTED],
        ),
    ],
)
def test_stage_affects_only_targeted_rows(spark, data_dir, name, given, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus(spark, given), data_dir
    )
    assert result_df.dtypes == make_corpus(spark, kept).dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_corpus(spark, kept)
    )


def test_pipeline_writes_sequences_for_retained_documents(
    spark, data_dir, tmp_path, plain_ids
):
    corpus_pipeline.main([data_dir, str(tmp_path)])
    layout_df, sequences_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("layout", "sequences")
    )
    chunks = layout_df.join(sequences_df, "sequence_id").collect()
    tokens_by_doc = {
        chunk.doc_id: list(
            np.frombuffer(chunk.ids, ID_TYPE)[chunk.offset :][: chunk.length]
        )
        for chunk in chunks
    }
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in [*CLEAN, REDACTED]
    }
    assert len(chunks) == len(tokens_by_doc)


def test_all_stages_handle_empty_input(spark, data_dir):
    empty_df = read_table(spark, data_dir, "documents").filter("doc_id < 0")
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
