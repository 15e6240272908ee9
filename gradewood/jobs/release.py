"""End-to-end release pipeline: train, publish, then validate and test the stored model."""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.functions.values import quoted
from gradewood.jobs.inputs import Source, open_source, parse_source
from gradewood.jobs.reports import write_predictions
from gradewood.jobs.train import train_and_publish
from gradewood.operators import parsing
from gradewood.operators.scoring import predict
from gradewood.schema import WINE, SampleSchema
from gradewood.session import run_together
from gradewood.sources.delimited import FILE_LINE_KEY
from gradewood.sources.filesystem import Location
from gradewood.sources.model_store import ModelStore
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Tables


def release_model(
    spark: SparkSession,
    training: Source,
    validation: Source,
    test: Source,
    model: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    schema: SampleSchema = WINE,
    resume: bool = False,
) -> Tables:
    """Train and publish a model, then score the validation files and the `.csv` test files.

    Writes `predictions`, `metrics` and `quarantine`, each with a `dataset` column; training reports
    are written under `training`. With `resume`, a run that was interrupted after publishing reuses
    its stored model, provided the training lines, seed, parameters and schema are unchanged. After
    a completed run, the model is always retrained.
    """
    store = ModelStore(spark, model)
    marker_dir = Location(spark, f"{output}/_finished")
    digest = _compute_training_digest(
        spark, training, str(output), seed, params, schema
    )
    run_info = store.notes()
    if (
        not resume
        or run_info.get("recipe") != digest
        or (marker_dir / run_info["release"]).exists()
    ):
        run_info = {"recipe": digest, "release": uuid.uuid4().hex}
        report_dir = f"{output}/training"
        train_and_publish(
            spark,
            training,
            model,
            report_dir,
            seed=seed,
            params=params,
            schema=schema,
            notes=run_info,
        )

    with ScratchDir(spark) as scratch:
        forest, validation_lines, test_lines = run_together(
            spark,
            [
                store.load,
                partial(parse_source, scratch, validation, schema),
                partial(parse_source, scratch, test, schema, csv_only=True),
            ],
        )
        parsed = validation_lines.withColumn("dataset", lit("validation")).unionByName(
            test_lines.withColumn("dataset", lit("test"))
        )
        predictions = predict(parsing.valid_samples(parsed, schema), forest).select(
            "dataset", *FILE_LINE_KEY, quoted(schema.label), "prediction"
        )
        rejected = parsing.rejected_lines(parsed, schema)
        tables = write_predictions(
            predictions, schema.label, output, by=["dataset"], quarantine=rejected
        )
    (marker_dir / run_info["release"]).publish_text(digest)
    return tables


def _compute_training_digest(
    spark: SparkSession, training: Source, *settings: object
) -> str:
    """Return a digest of the training lines and `settings` that is independent of row order."""
    with ScratchDir(spark) as scratch:
        _, lines = open_source(scratch, training)
        line_hash = xxhash64(*FILE_LINE_KEY, "line_text")
        checksum = lines.agg(count("*"), bit_xor(line_hash)).first()
    return hashlib.sha256(repr((*checksum, *settings)).encode()).hexdigest()
