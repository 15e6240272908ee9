"""Five-stage pipeline that converts raw documents into packed training data.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra ones. Every stage treats null text as
empty, evaluates rows with null or duplicate ids by their own text, and returns an empty result for
empty input.

Run it as `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT`.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gradewood.llm.decontamination import drop_contaminated
from gradewood.llm.documents import unused_column_name
from gradewood.llm.packing import assemble_sequences, pack_documents
from gradewood.llm.queries import BYTE_TOKENIZER, is_held_out
from gradewood.llm.secret_scan import scan_secrets
from gradewood.llm.simhash import drop_near_duplicates
from gradewood.llm.spans import redact
from gradewood.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from gradewood.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import read_table
from gradewood.sources.scratch import ScratchDir, temporary_location
from gradewood.sources.tables import write_tables

EOS_TOKEN_ID = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Keep all if it has no rows."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(model.score() < DEFAULT_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars` for the affected documents only."""
    spans_col = unused_column_name(docs)
    scanned = scan_secrets(docs, temporary_location(spark), output=spans_col)
    redacted = scanned.withColumn("text", redact(col("text"), col(spans_col)))
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 1024-token sequence."""
    return pack_documents(
        docs,
        DocumentEncoder.from_file(resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an
    executor only reruns tasks of the current stage. Each checkpoint is deleted as soon as the next
    one is complete; the packing stage materializes its own output.
    """
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as previous_stack:
        for _, stage in filter_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(ScratchDir(spark)).keep(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
        return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Write the training `sequences` and a `layout` table of each document's chunk positions."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    chunks = run(spark, args.data_folder)
    sequences = assemble_sequences(chunks, pad_id=EOS_TOKEN_ID)
    write_tables(spark, args.output, sequences=sequences, layout=chunks.drop("ids"))


if __name__ == "__main__":
    main()
