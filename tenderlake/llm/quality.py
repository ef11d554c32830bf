"""A quality classifier: a support-vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Features are binary indicators of word and word-shape n-grams. Each is scaled by its log-count ratio between
the classes, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., ICML 2008).
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, xxhash64

from tenderlake.llm.batches import to_list_array, split_batches, iter_utf8_bytes
from tenderlake.llm.hashing import (
    GOLDEN_GAMMA,
    ngram_hashes,
    sorted_distinct,
    word_hashes,
)
from tenderlake.llm.labelled import logistic, sample_training_examples
from tenderlake.storage.scratch import materialize, scratch_scope

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
# Number of feature indices each task holds in memory during training, about 32 MB.
FEATURES_PER_SHARD = 8_000_000

# A word shape keeps punctuation and maps letters and digits to their character class. Non-ASCII bytes count as letters.
_CHAR_CLASSES = {b"A": string.ascii_uppercase.encode(), b"0": string.digits.encode()}
_CHAR_CLASSES[b"a"] = string.ascii_lowercase.encode() + bytes(range(128, 256))
_TO_SHAPE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()),
)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed features for a text's word 1- and 2-grams and word-shape 1- to 3-grams.

    A shape also encodes whether its word repeats the previous one, so repetition is detected regardless of vocabulary.
    """
    words = word_hashes(text.split())
    char_classes = np.frombuffer(b" " + text.translate(_TO_SHAPE), np.uint8)
    shapes = ~word_hashes(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes().split()
    )
    shapes[1:] += words[1:] == words[:-1]
    ngrams = np.concatenate(
        [
            words,
            ngram_hashes(words, 2),
            shapes,
            ngram_hashes(shapes, 2),
            ngram_hashes(shapes, 3),
        ]
    )
    return sorted_distinct(
        ((ngrams * GOLDEN_GAMMA) >> (64 - FEATURE_BITS)).astype(np.int32)
    )


def scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalised so that long and short texts are comparable."""
    values = ratios[features].astype(np.float64)
    return values / (math.sqrt(values @ values) or 1.0)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, text: bytes) -> float:
        features = ngram_features(text)
        return (
            scale_features(features, self.ratios) @ self.weights[features] + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where 0.5 or above is good quality. Null or empty text uses only the bias."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(
                    3
                    * np.fromiter(map(self.margin, iter_utf8_bytes(texts)), np.float64)
                )
            )

        return quality_score(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on up to ``max_examples`` labelled documents. ``labels`` has ``doc_id`` and ``label`` (1 for good quality).

    Training sets too large for one task are split into shards, whose models are averaged. With no examples, every
    text scores 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = [ngram_features(text) for text in iter_utf8_bytes(batch["text"])]
            features = to_list_array(np.concatenate(rows), [len(row) for row in rows])
            yield pa.record_batch({"label": batch["label"], "features": features})

    with scratch_scope():
        texts = sample_training_examples(documents, labels, max_examples)
        examples = materialize(
            texts.mapInArrow(featurize, "label int, features array<int>")
        )
        counts = _count_features_by_class(examples)
        ratios = log_count_ratios(counts)
        weights = _fit_averaged_weights(
            examples, ratios, 1 + int(counts.sum()) // FEATURES_PER_SHARD, cost
        )
    return QualityModel(ratios, weights[:-1].astype(np.float32), float(weights[-1]))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0, given one row of counts per class.

    Smoothing is proportional to class size, so unseen features have a log ratio of zero.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    frequencies = counts / totals + 1 / totals.min()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    signs: Sequence[int],
    ratios: np.ndarray,
    cost: float,
    *,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit weights that minimise half their squared norm plus ``cost`` times the hinge loss; the last is the bias.

    Each full pass over the examples is followed by a few passes over the support vectors. Training stops early
    once no example violates its optimality condition by more than ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for epoch in range(100):
        is_full_pass, max_violation = epoch % 5 == 0, 0.0
        for index in rng.permutation(
            len(rows) if is_full_pass else np.flatnonzero(duals)
        ):
            features, sign = rows[index], signs[index]
            values = scale_features(features, ratios)
            gradient = sign * (values @ weights[features] + bias) - 1
            curvature = values @ values + 1
            step = (
                min(max(duals[index] - gradient / curvature, 0.0), cost) - duals[index]
            )
            if step:
                duals[index] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_violation = max(max_violation, abs(step) * curvature)
        if is_full_pass and max_violation <= tolerance:
            break
    return np.append(weights, bias)


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Compute the document frequency of each feature per class."""
    by_feature = examples.select("label", explode("features").alias("feature")).groupBy(
        "feature"
    )
    doc_freqs = by_feature.agg(
        F.sum(1 - col("label")).alias("bad"), F.sum("label").alias("good")
    ).toArrow()
    counts = np.zeros((2, N_FEATURES))
    counts[:, doc_freqs["feature"].to_numpy()] = (
        doc_freqs["bad"].to_numpy(),
        doc_freqs["good"].to_numpy(),
    )
    return counts


def _fit_averaged_weights(
    examples: DataFrame, ratios: np.ndarray, n_shards: int, cost: float
) -> np.ndarray:
    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, signs = [], []
        for batch in batches:
            rows += [features.values.to_numpy() for features in batch["features"]]
            signs += [2 * label - 1 for label in batch["label"].to_pylist()]
        weights = dual_coordinate_descent(rows, signs, ratios, cost)
        nonzero_idx = np.flatnonzero(weights)
        yield pa.record_batch(
            {"feature": nonzero_idx, "weight": weights[nonzero_idx] / n_shards}
        )

    row_hash = xxhash64("label", "features")
    shards = examples.repartitionById(
        n_shards, pmod(row_hash, lit(n_shards)).cast("int")
    )
    models = shards.sortWithinPartitions(row_hash).mapInArrow(
        fit_shard, "feature long, weight double"
    )
    average = models.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(N_FEATURES + 1)
    weights[average["feature"].to_numpy()] = average["weight"].to_numpy()
    return weights
