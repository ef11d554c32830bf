"""Pack documents into training sequences in Hilbert-curve order, so that each sequence contains related texts.

Each document's tokens are hashed to a vector, which is projected to a few dimensions. Documents are sorted by the
Hilbert index of that point and concatenated into one token stream, which is split into sequences.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.batches import to_list_array, split_batches
from tenderlake.llm.expressions import nested_literal
from tenderlake.llm.hashing import GOLDEN_GAMMA, mix64, sorted_distinct
from tenderlake.llm.hilbert import hilbert_keys
from tenderlake.llm.ranges import KeyRanges
from tenderlake.llm.vocabularies import broadcast_tokenizer
from tenderlake.llm.word_encoder import WordEncoder
from tenderlake.session import get_shuffle_partitions
from tenderlake.storage.scratch import materialize

DIMENSIONS = 6
BITS_PER_DIMENSION = 10
# Range sizes are random, so assign many ranges to each task to reduce skew.
RANGES_PER_TASK = 32

_SORT_KEYS = ["curve_key", "tie_break"]


def pack_documents(
    documents: DataFrame,
    encoder: WordEncoder,
    *,
    separator_id: int,
    sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment. Every sequence but the last is full.

    Columns: ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``curve_key``.

    Every row of ``documents`` is packed, including duplicates and null ids, and ends with ``separator_id``; a null
    or empty text yields only the separator. Long texts span multiple sequences. Documents with the same Hilbert key
    are ordered by a hash of their id and tokens, which also spreads heavily duplicated texts across tasks. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    positioned = _with_stream_position(
        materialize(_encode_documents(documents, encoder, separator_id))
    )
    position = col("position")
    n_tokens = col("doc_tokens")
    first_seq, last_seq = (
        call_function("div", pos, lit(sequence_length))
        for pos in (position, position + n_tokens - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    start = greatest(sequence_start - position, lit(0))
    length = least(sequence_start + sequence_length - position, n_tokens) - start
    bytes_per_id = encoder.id_type.itemsize
    segment_bytes = substring(
        "id_bytes",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return positioned.withColumn(
        "sequence_id", explode(sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        *alias_columns(
            start=start,
            length=length,
            ids=_bytes_to_ids(segment_bytes, encoder.id_type),
        ),
        "doc_tokens",
        "sequence_id",
        (position + start - sequence_start).alias("offset"),
        "curve_key",
    )


def build_training_sequences(
    segments: DataFrame, *, padding_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate segments by ``sequence_id`` into padded ``ids`` and per-segment ``doc_ids`` and ``lengths``."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = flatten("pieces.ids")
    padded = concat(ids, array_repeat(lit(padding_id), sequence_length - size(ids)))
    sequences = segments.groupBy("sequence_id").agg(sorted_segments.alias("pieces"))
    return sequences.select(
        "sequence_id",
        *alias_columns(ids=padded, doc_ids="pieces.doc_id", lengths="pieces.length"),
    )


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Compute the Hilbert key of each non-empty array of token ids.

    The hashes of the distinct tokens are read as one signed byte per dimension and summed. Divided by the square root
    of their count, the sums are approximately normal, and the logistic function spreads them evenly over the grid.
    """
    points = np.empty((len(documents), DIMENSIONS))
    for point, ids in zip(points, documents):
        directions = (
            mix64(sorted_distinct(ids) + GOLDEN_GAMMA)
            .view(np.int8)
            .reshape(-1, 8)[:, :DIMENSIONS]
        )
        point[:] = (
            np.ones(len(directions)) @ directions + len(directions) / 2
        ) / np.sqrt(len(directions))
    byte_stddev = 256 / np.sqrt(12)
    unit_coords = (1 + np.tanh(0.85 * points / byte_stddev)) / 2
    return hilbert_keys(
        np.rint(unit_coords * ((1 << BITS_PER_DIMENSION) - 1)), BITS_PER_DIMENSION
    )


def _encode_documents(
    documents: DataFrame, encoder: WordEncoder, separator_id: int
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``curve_key``, ``doc_tokens``, ``id_bytes`` and ``tie_break``."""
    broadcast_encoder = broadcast_tokenizer(documents.sparkSession, encoder)
    separator = np.array([separator_id], encoder.id_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 16 << 20):
            ids = [
                np.append(tokens.values, separator)
                for tokens in broadcast_encoder.value.encode(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": curve_keys(ids),
                    "doc_tokens": [len(tokens) for tokens in ids],
                    "id_bytes": [tokens.tobytes() for tokens in ids],
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(
        encode, "doc_id long, curve_key long, doc_tokens long, id_bytes binary"
    )
    return encoded.withColumn("tie_break", xxhash64("doc_id", "id_bytes"))


def _with_stream_position(encoded: DataFrame) -> DataFrame:
    """Add ``position``, the document's global token offset: its range's offset plus its offset within the range."""
    ranges = KeyRanges.of(
        encoded,
        _SORT_KEYS,
        RANGES_PER_TASK * get_shuffle_partitions(encoded.sparkSession),
    )
    with_range = encoded.withColumn("range", ranges.index())
    totals = dict(with_range.groupBy("range").sum("doc_tokens").collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(len(ranges.bounds))), initial=0
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(_SORT_KEYS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_in_range = F.sum("doc_tokens").over(window) - col("doc_tokens")
    return with_range.withColumn(
        "position",
        nested_literal(offsets, "array<long>")[col("range")] + offset_in_range,
    )


def _bytes_to_ids(id_bytes: Column, id_type: np.dtype) -> Column:
    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        segments = packed.to_pylist()
        ids = np.frombuffer(b"".join(segments), id_type).astype(np.int32)
        return to_list_array(
            ids, [len(segment) // id_type.itemsize for segment in segments]
        )

    return unpack_ids(id_bytes)
