"""Helpers for pretrained tokenizer files, which are read once and broadcast to the executors."""

import os
import pickle
from pathlib import Path
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, tokenizer: Any) -> Broadcast:
    """Broadcast a tokenizer so that each worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(tokenizer))


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
