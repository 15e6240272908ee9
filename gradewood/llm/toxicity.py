"""Score texts for toxicity with a sparse logistic regression, fitted by FTRL-proximal.

A text's features are the presence of its words, their stems, its word n-grams and its skip-grams,
all hashed into a fixed space. Each coordinate has its own learning rate, so a rare insult is
learned from a few examples, and the L1 term leaves all but about a thousand weights at exactly zero
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).

A single insult must outweigh thousands of harmless words, so during training each feature is
scaled by its log-count ratio between toxic and clean texts (Wang and Manning, "Baselines
and Bigrams", 2012). The ratio is then multiplied into the weight, making scoring a plain sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from gradewood.llm.arrays import bind
from gradewood.llm.batches import slice_by_size
from gradewood.llm.documents import text_or_empty, extract_words
from gradewood.session import repartition_small_scan
from gradewood.sources.scratch import ScratchDir

DEFAULT_THRESHOLD = 0.7

# Word features have value 1. Phrases outnumber words and mostly occur once, so down-weight them.
_PHRASE_VALUE = 0.25
_BIAS_VALUE = 3.0
_NEGLIGIBLE_ERROR = 1e-4
_WORDS_PER_SLICE = 100_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FeatureSpace:
    """Hashed feature space: words and stems in the lower half, phrases in the upper, bias last."""

    hash_bits: int = 24
    max_order: int = 2
    max_skip: int = 1
    stem_length: int = 5

    @property
    def bias(self) -> int:
        return 1 << self.hash_bits

    def hashed_words(self) -> Column:
        """Return a struct of the text's hashed `words` and the hashed `stems` of longer words."""

        def hash_words(words: Column) -> Column:
            long_words = F.filter(words, lambda word: length(word) > self.stem_length)
            stem_hashes = transform(
                long_words, lambda word: xxhash64(word.substr(1, self.stem_length))
            )
            word_hashes = transform(words, lambda word: xxhash64(word))
            return struct(word_hashes.alias("words"), stem_hashes.alias("stems"))

        return bind(extract_words(), hash_words)

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the value each feature takes when present in a text."""
        return np.array([1.0, _PHRASE_VALUE, _BIAS_VALUE])[
            features >> (self.hash_bits - 1)
        ]

    def present(
        self, texts: pa.Array, mask: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield each text's distinct features from `hashed_words`, filtered by `mask` if given."""
        for batch_slice in slice_by_size(
            texts.field("words").value_lengths(), _WORDS_PER_SLICE
        ):
            row_indices, features = map(
                np.concatenate, zip(*self._occurrences(texts[batch_slice]))
            )
            pairs = row_indices << 32 | features
            pairs = np.sort(pairs if mask is None else pairs[mask[features]])
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            row_starts = np.searchsorted(
                pairs >> 32, np.arange(1, batch_slice.stop - batch_slice.start)
            )
            yield from np.split(pairs.astype(np.int32), row_starts)

    def _occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and feature ids of all occurrences, per feature type."""

        def to_feature_ids(hashes: np.ndarray, offset: int = 0) -> np.ndarray:
            return offset + (hashes >> np.uint64(65 - self.hash_bits)).astype(np.int64)

        def to_phrase_features(
            phrase_hashes: np.ndarray, distance: int
        ) -> tuple[np.ndarray, np.ndarray]:
            within_text = row_indices[:-distance] == row_indices[distance:]
            return row_indices[distance:][within_text], to_feature_ids(
                phrase_hashes[within_text], self.bias // 2
            )

        yield np.arange(len(texts)), np.full(len(texts), self.bias)
        row_indices, stem_hashes = _flatten_lists(texts.field("stems"))
        yield row_indices, to_feature_ids(~stem_hashes)
        row_indices, hashes = _flatten_lists(texts.field("words"))
        yield row_indices, to_feature_ids(hashes)
        ngram_hashes = hashes
        for distance in range(1, self.max_order):
            ngram_hashes = _combine_hashes(ngram_hashes[:-1], hashes[distance:])
            yield to_phrase_features(ngram_hashes, distance)
        for distance in range(2, self.max_skip + 2):
            yield to_phrase_features(
                _combine_hashes(
                    hashes[:-distance] + np.uint64(distance), hashes[distance:]
                ),
                distance,
            )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings. `max_examples` caps the training set and `shard_chars` the text per task.

    `smoothing` is a pseudo-count: the number of virtual examples, across both classes, that
    contain every feature.
    """

    alpha: float = 0.5
    beta: float = 2.0
    l1: float = 5.0
    l2: float = 0.0
    smoothing: float = 8.0
    epochs: int = 12
    max_examples: int = 30_000
    shard_chars: int = 32_000_000


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model that stores only the features with non-zero weights."""

    space: FeatureSpace
    features: np.ndarray
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the row's `text` is toxic. No other column is used.

        A null or empty text is scored on the bias term alone.
        """

        def toxicity_score(texts: pa.Array) -> pa.Array:
            has_weight = np.zeros(self.space.bias + 1, dtype=bool)
            has_weight[self.features] = True
            contributions = self.weights * self.space.values(self.features)
            margins = [
                contributions[np.searchsorted(self.features, text_features)].sum()
                for text_features in self.space.present(texts, has_weight)
            ]
            return pa.array(_sigmoid(np.array(margins)))

        # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
        return arrow_udf(toxicity_score, "double").asNondeterministic()(
            self.space.hashed_words()
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    params: FtrlParams = FtrlParams(),
    space: FeatureSpace = FeatureSpace(),
) -> ToxicityModel:
    """Fit a class-balanced model on the documents that `labels_df` marks with `toxic` 0 or 1.

    At most `params.max_examples` labels are sampled by a hash of their id. Their documents are
    hash-partitioned into shards of bounded size, each shard is fitted in a task, and the weights
    are averaged. The result does not depend on the order or partitioning of the input.

    Null ids and null labels are ignored, examples are deduplicated by text and label, and a
    document with both labels is treated as toxic. If either class has no examples, the model
    is empty and scores every text 0.5.
    """
    sampled_labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(params.max_examples)
    )
    texts_df = documents_df.select("doc_id", text_or_empty().alias("text"))
    with ScratchDir(documents_df.sparkSession) as scratch:
        examples_df = scratch.keep(
            texts_df.join(broadcast(sampled_labels_df), "doc_id")
            .drop("doc_id")
            .distinct()
        )
        n_toxic, n_clean, n_chars = examples_df.selectExpr(
            "count_if(toxic = 1)", "count_if(toxic = 0)", "sum(length(text))"
        ).first()
        if not (n_toxic and n_clean):
            return ToxicityModel(space, np.empty(0, dtype=np.int64), np.empty(0))
        n_shards = math.ceil((n_chars or 1) / params.shard_chars)
        toxic_weight = n_clean / n_toxic

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [features.tobytes() for features in space.present(texts)], pa.binary()
            )

        def fit_shard(shard: pa.Table) -> pa.Table:
            return _fit_shard(shard, toxic_weight, params, space)

        weights = (
            repartition_small_scan(examples_df)
            .select(
                xxhash64("text", "toxic").alias("order"),
                "toxic",
                arrow_udf(extract_features, "binary")(space.hashed_words()).alias(
                    "features"
                ),
            )
            .groupBy(pmod("order", lit(n_shards)))
            .applyInArrow(fit_shard, "feature long, weight double")
            .groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
            .sort_by("feature")
        )
    return ToxicityModel(
        space, weights["feature"].to_numpy(), weights["weight"].to_numpy()
    )


def _fit_shard(
    shard: pa.Table, toxic_weight: float, params: FtrlParams, space: FeatureSpace
) -> pa.Table:
    """Fit one shard and return its non-zero weights, scaled by their log-count ratios."""
    examples = [
        (
            np.frombuffer(shard["features"][row].as_buffer(), np.int32),
            shard["toxic"][row].as_py(),
        )
        for row in pc.sort_indices(shard["order"]).to_pylist()
    ]
    counts = _ClassFeatureCounts(examples, space.bias, params.smoothing)
    values = space.values(counts.features)

    def scale_example(
        features: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        slots = counts.slots(features)
        log_ratios = counts.evidence(slots, own_label=label)
        return (
            slots[log_ratios > 0],
            (log_ratios * values[slots])[log_ratios > 0],
            label,
        )

    weights = _run_ftrl(
        [scale_example(*example) for example in examples],
        len(values),
        toxic_weight,
        params,
    )
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": counts.features[nonzero],
            "weight": weights[nonzero] * counts.evidence(nonzero),
        }
    )


class _ClassFeatureCounts:
    """Per-class document frequencies of the features found in at least two toxic examples.

    These features and the bias are assigned dense indices, called slots, in ascending order.
    """

    def __init__(
        self, examples: list[tuple[np.ndarray, int]], bias: int, smoothing: float
    ) -> None:
        toxic_features = [features for features, label in examples if label]
        feature_ids, doc_freqs = np.unique(
            np.concatenate([np.int32([]), *toxic_features]), return_counts=True
        )
        self.features = np.union1d(feature_ids[doc_freqs > 1], [bias])
        self._prior = smoothing / len(examples)
        self._sizes = np.bincount([label for _, label in examples], minlength=2)
        self._holders = np.zeros((2, len(self.features)), dtype=np.int32)
        for features, label in examples:
            self._holders[label, self.slots(features)] += 1

    def slots(self, features: np.ndarray) -> np.ndarray:
        """Map features to their slots, dropping any that have none."""
        indices = np.searchsorted(self.features, features)
        return indices[self.features[indices] == features]

    def evidence(self, slots: np.ndarray, own_label: int | None = None) -> np.ndarray:
        """Return each slot's toxic-to-clean log-count ratio, floored at 0. The bias gets 1.

        `own_label` leaves the current example out of its class's counts (leave-one-out), so it
        is treated like an unseen text and its rare words cannot leak its label.
        """
        clean_rate, toxic_rate = (
            (self._holders[label, slots] - (label == own_label)) / max(size, 1)
            + self._prior
            for label, size in enumerate(self._sizes)
        )
        return np.where(
            slots == len(self.features) - 1,
            1.0,
            np.log(toxic_rate / clean_rate).clip(min=0),
        )


def _run_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_slots: int,
    toxic_weight: float,
    params: FtrlParams,
) -> np.ndarray:
    """Run FTRL-proximal over (slots, values, label) examples and return each slot's weight."""
    linear_accum, gradient_norms = np.zeros((2, n_slots))

    def compute_weights(slots: np.ndarray) -> np.ndarray:
        linear = linear_accum[slots]
        quadratic = (params.beta + gradient_norms[slots]) / params.alpha + params.l2
        return (linear.clip(-params.l1, params.l1) - linear) / quadratic

    for slots, values, label in examples * params.epochs:
        weights = compute_weights(slots)
        error = (_sigmoid((weights * values).sum()) - label) * (
            toxic_weight if label else 1.0
        )
        if abs(error) > _NEGLIGIBLE_ERROR:
            gradient = error * values
            old_norms = gradient_norms[slots]
            new_norms = np.sqrt(old_norms * old_norms + gradient * gradient)
            linear_accum[slots] += (
                gradient - (new_norms - old_norms) / params.alpha * weights
            )
            gradient_norms[slots] = new_norms
    return compute_weights(np.arange(n_slots))


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, lists.flatten().to_numpy().view(np.uint64)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left * _GOLDEN_RATIO) ^ right) * _GOLDEN_RATIO


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
