"""Shared classifier utilities: held-out folds, size-limited training samples and score conversion."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tenderlake.storage.scratch import materialize


@dataclass(frozen=True)
class HeldOutFold:
    """A fold of the documents where the CRC-32 of ``doc_id`` (as a string) modulo ``n_folds`` equals ``remainder``."""

    n_folds: int
    remainder: int

    def holds_row(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_folds == self.remainder


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` labelled documents, sampled deterministically by ID hash.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are IDs with
    conflicting labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sample = materialize(
        consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return examples.select("text", col("label").cast("int"))


def logistic(values: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(np.divide(values, 2))) / 2
