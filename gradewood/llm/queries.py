"""Predefined reports that each apply one operator to the full corpus in a data directory.

The directory contains the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gradewood.llm import chat, pii, spans
from gradewood.llm.decontamination import find_contamination
from gradewood.llm.packing import pack_documents
from gradewood.llm.pii.candidates import STANDARD_PATTERNS
from gradewood.llm.search import top_k
from gradewood.llm.secret_scan import BASE_RULES, scan_secrets
from gradewood.llm.simhash import near_duplicate_groups
from gradewood.llm.token_counts import count_tokens, read_vocabulary
from gradewood.llm.token_files import TokenFiles
from gradewood.llm.tokenizing import ID_TYPE, DocumentEncoder, resolve_tokenizer_path
from gradewood.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import read_table
from gradewood.sources.scratch import temporary_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def is_held_out() -> Column:
    """Flag the deterministic one-third holdout, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those matches, and all spans."""
    scanned = scan_secrets(
        _read_documents(spark, data_dir), temporary_location(spark), output="spans"
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        scanned, kinds, F.filter("spans", lambda span: span["kind"].isin(kinds))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of `certain` spans per kind, their digest, and all spans."""
    model = pii.fit_span_model(pii.starter_examples(spark))
    annotated = pii.find_personal_data(_read_documents(spark, data_dir), model)
    return _build_span_report(
        annotated,
        list(STANDARD_PATTERNS),
        F.filter("spans", lambda span: span["certain"]),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_toxicity(read_table(spark, data_dir, "documents"), labels)
    scored = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and subword token count."""
    return count_tokens(
        _read_documents(spark, data_dir),
        read_vocabulary(resolve_tokenizer_path(PIECE_VOCABULARY)),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, quantized to 1/64."""
    quantized = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(64 * x)),
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    neighbours = top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return neighbours.withColumn("score", col("score").try_cast("long"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return one row per document."""
    files = TokenFiles(spark, temporary_location(spark))
    encoder = DocumentEncoder.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    files.write(read_table(spark, data_dir, "documents"), encoder)
    return files.read().select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    encoder = DocumentEncoder.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    return pack_documents(_read_documents(spark, data_dir), encoder).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse the output back, and compute digests for each conversation.

    Unlike formatting, computing a digest requires collecting the whole conversation into one row.
    """
    serialized_turns = transform(
        chat.parse_turns(col("formatted")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_part = struct(
        "part",
        serialized_turns.alias("turns"),
        chat.extract_loss_text(col("formatted"), col("loss_mask")).alias("learned"),
    )
    conversations = (
        chat.format_chats(events)
        .select(
            "conv_id", parsed_part.alias("part"), length("formatted").alias("n_chars")
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.learned", "")
    return conversations.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("n_chars").alias("formatted_chars"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _build_span_report(
    annotated: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return annotated.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans.describe(base_spans), 256).alias("base_sha256"),
        spans.describe(col("spans")).alias("spans"),
    )
