"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH with exact reranking.

Each vector is hashed to one bucket per table, and each query is replicated to the buckets it probes. Tasks score
the queries in a bucket against its vectors. The number of probes needed to reach the target recall depends on the
data, so it is tuned first by running an exact search for a bounded sample of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode_outer,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
)

from tenderlake.llm.batches import to_list_array, split_batches
from tenderlake.llm.blocks import assign_blocks
from tenderlake.llm.cross_polytope import CrossPolytopeTables
from tenderlake.storage.scratch import materialize, materialize_result

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_BATCH_ROWS = 256


@dataclass(frozen=True)
class SearchSettings:
    """Index layout and tuning parameters.

    The bucket count per table scales with the data so that each bucket holds about ``bucket_rows`` rows. Buckets
    with more than ``block_rows`` vectors or queries are split into blocks across tasks. The probe count is the
    minimum that reaches the target ``recall`` on a sample of up to ``tuning_queries`` queries.
    """

    n_tables: int = 8
    bucket_rows: int = 4096
    block_rows: int = 16_384
    recall: float = 0.97
    tuning_queries: int = 200


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    ties are broken by ascending id. Rows with a null id are dropped, as are vectors that are null, zero, or contain
    a null or non-finite component. Shorter vectors are zero-padded, and duplicate ids are returned once, with their
    highest score. The result is empty if either input is empty.
    """
    return materialize_result(
        vectors.sparkSession,
        lambda: _search_index(
            _filter_valid_vectors(vectors), _filter_valid_vectors(queries), k, settings
        ),
    )


def _search_index(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    # Duplicate vectors tie, so only the first k, plus one to allow for a self-match, can appear in the result.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = materialize(
        vectors.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    queries = materialize(queries)
    n_rows, max_dim = (
        vectors.unionByName(queries).agg(count("*"), F.max(size("embedding"))).first()
    )
    width = 1 << ((max_dim or 1) - 1).bit_length()
    bits = max(width.bit_length(), (n_rows // settings.bucket_rows).bit_length())
    tables = CrossPolytopeTables(width, settings.n_tables, bits)
    n_probes = _tune_probe_count(vectors, queries, k, tables, settings)

    bucketed_vectors = _assign_buckets(vectors, tables.buckets, width).withColumn(
        "is_query", lit(False)
    )
    bucketed_queries = _assign_buckets(
        queries, partial(tables.probes, n_probes=n_probes), width
    ).withColumn("is_query", lit(True))

    def rerank(block: pa.Table) -> pa.Table:
        is_query = block["is_query"].to_numpy()
        return _top_k_pairs(block.filter(is_query), block.filter(~is_query), k, width)

    bucketed = bucketed_vectors.unionByName(bucketed_queries)
    blocks = assign_blocks(
        bucketed, "bucket", "vec_id", col("is_query"), lit(1 / settings.block_rows)
    )
    return _rank_top_k(
        blocks.groupBy("bucket", "block").applyInArrow(rerank, _SCORED_SCHEMA), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _assign_buckets(
    df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> DataFrame:
    """Explode each row into one row per ``bucket`` returned by ``bucket_fn``."""

    @arrow_udf("array<long>")
    def find_buckets(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _BATCH_ROWS)
        buckets = np.concatenate(
            [
                bucket_fn(_as_matrix(embeddings[i : i + _BATCH_ROWS], width))
                for i in starts
            ]
        )
        return to_list_array(buckets.ravel(), [buckets[0].size] * len(buckets))

    return df.withColumn("bucket", explode_outer(find_buckets("embedding")))


def _tune_probe_count(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tables: CrossPolytopeTables,
    settings: SearchSettings,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    sample = (
        queries.orderBy(xxhash64("vec_id"))
        .limit(settings.tuning_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    width = tables.width

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            yield from _top_k_pairs(sample, pa.table(batch), k, width).to_batches()

    exact_top_k = _rank_top_k(vectors.mapInArrow(score_batches, _SCORED_SCHEMA), k)
    ground_truth = (
        vectors.join(broadcast(exact_top_k), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    query_matrix = _as_matrix(sample["embedding"], width)
    true_buckets = tables.buckets(_as_matrix(ground_truth["embedding"], width))
    n_probes = 16
    while True:
        is_hit = (
            tables.probes(query_matrix, n_probes)[query_idx] == true_buckets[:, :, None]
        ).any(axis=1)
        recall = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recall[-1] >= min(settings.recall, 1):
            return int(np.argmax(recall >= min(settings.recall, 1))) + 1
        n_probes *= 2


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    pairs = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two (which is exact) to avoid overflow."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(list_array), width))
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _top_k_pairs(queries: pa.Table, vectors: pa.Table, k: int, width: int) -> pa.Table:
    """Return the ``k`` most similar vectors for each query, including ties."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = _as_matrix(queries["embedding"], width)
    vec_matrix = _as_matrix(vectors["embedding"], width)
    query_norms = np.linalg.norm(query_matrix, axis=1)
    vec_norms = np.linalg.norm(vec_matrix, axis=1)
    effective_k = min(len(vec_ids), k + len(vec_ids) - len(np.unique(vec_ids)))
    candidates = [np.empty((0, 2), np.int64)]
    for start in range(0, len(query_matrix) if effective_k else 0, _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        approx_scores = (
            query_matrix[batch] @ vec_matrix.T / np.outer(query_norms[batch], vec_norms)
        )
        approx_scores[query_ids[batch, None] == vec_ids] = -np.inf
        cutoff = np.partition(approx_scores, -effective_k, axis=1)[:, [-effective_k]]
        candidates.append(np.argwhere(approx_scores > cutoff - 1e-12) + [start, 0])
    # Rounding in a matrix product depends on position, so recompute scores pairwise to make duplicates tie exactly.
    query_idx, vec_idx = np.concatenate(candidates).T
    scores = (query_matrix[query_idx] * vec_matrix[vec_idx]).sum(axis=1) / (
        query_norms[query_idx] * vec_norms[vec_idx]
    )
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids[vec_idx], "score": scores}
    )
