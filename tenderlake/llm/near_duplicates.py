"""Cluster near-duplicate documents using SetSketch LSH, verified by exact Jaccard similarity of shingle sets.

1. Documents with identical shingle sets are represented by the one with the lowest ID.
2. Documents that match on a band of registers share a bucket. Members of oversized buckets are re-bucketed by their
   rarest shingles (prefix filtering), which loses no pairs and separates shared boilerplate from true duplicates.
3. Each member is compared with its bucket's leader, so a group of duplicates costs about one comparison per
   document. Similarity is first estimated from the sketches, and texts are read only if it may meet the threshold.
4. Members left outside their leader's cluster are compared with the rest of their buckets. This runs in blocks of
   bounded size that emit only edges that merge two clusters, so the full list of pairs is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.batches import binary_to_matrix, split_batches, iter_utf8_bytes
from tenderlake.llm.blocks import assign_blocks
from tenderlake.llm.buckets import (
    build_leader_pairs,
    build_prefix_buckets,
    find_unresolved_groups,
    with_bucket_leaders,
)
from tenderlake.llm.setsketch import REGISTER_TYPE, JointEstimate, sketch_sets
from tenderlake.llm.shingles import (
    meets_jaccard_threshold,
    shingle_hashes,
    shingle_set,
    find_connecting_edges,
)
from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import hint_large_lookup, join_skewed
from tenderlake.storage.scratch import materialize, materialize_result

# Shorter texts count as this many shingles, which bounds a block's document count as well as its memory use.
_MIN_WEIGHT_IN_BLOCK = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    With the defaults, the LSH false negative rate is one in four million at the threshold and one in a billion at
    a similarity of 0.8. ``crowd`` is the bucket size above which prefix filtering is used, and ``block_shingles`` is
    the number of shingles one task holds for each side of a bucket. Neither affects recall.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    n_bands: int = 40
    band_registers: int = 4
    crowd: int = 16
    block_shingles: int = 500_000

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the cluster) and ``kept`` for every row.

    A text that is null or has no words has no shingles and matches nothing. Rows sharing an ID are treated as one
    document with the matches of all its texts. A row with a null ID matches nothing, has a null ``component_id``
    and is kept. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    return materialize_result(
        documents.sparkSession, lambda: _assign_clusters(texts, config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-ID document in each cluster, preserving all columns and deduplicating its repeated rows."""
    clusters = cluster_near_duplicates(documents, config).filter(col("n_shingles") > 0)
    near_duplicate_ids = clusters.filter(~col("kept")).select("doc_id")
    repeated_ids = (
        clusters.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select("doc_id")
    )

    def filter_by_ids(how: str, ids: DataFrame) -> DataFrame:
        return documents.join(
            hint_large_lookup(ids), documents["doc_id"] == ids["doc_id"], how
        )

    if repeated_ids.isEmpty():
        return filter_by_ids("anti", near_duplicate_ids)
    return filter_by_ids("anti", near_duplicate_ids.union(repeated_ids)).union(
        filter_by_ids("semi", repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with the ``size``, 128-bit ``digest`` and sketch ``registers`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 128 << 10):
            sets = [
                shingle_hashes(text, config.shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(hashes) for hashes in sets],
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "registers": [
                        registers.tobytes()
                        for registers in sketch_sets(sets, config.n_registers)
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, registers binary"
    )


def _assign_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(sketch_documents(texts, config))
    is_matchable = (col("size") > 0) & col("doc_id").isNotNull()
    representatives = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    distinct_sets = sketches.join(
        representatives.select(col("first").alias("doc_id")), "doc_id", "semi"
    )

    band_buckets = materialize(_build_band_buckets(distinct_sets, config))
    candidate_ids = band_buckets.groupBy("doc_id").agg(
        (F.max("n_members") > config.crowd).alias("crowded")
    )
    candidates = materialize(texts.join(hint_large_lookup(candidate_ids), "doc_id"))
    shingles = _explode_shingles(candidates.filter("crowded"), config)
    prefix_buckets = with_bucket_leaders(
        materialize(build_prefix_buckets(shingles, config.threshold)), config.threshold
    )
    members = band_buckets.filter(col("n_members") <= config.crowd).unionByName(
        materialize(prefix_buckets)
    )

    candidate_pairs = _filter_candidate_pairs(
        build_leader_pairs(members), sketches, config
    )
    clusters = connected_components(
        _verify_pairs(candidate_pairs, candidates, config), "left", "right"
    )
    extra_edges = materialize(
        _link_unresolved_members(
            materialize(find_unresolved_groups(members, clusters)), candidates, config
        )
    )
    if not extra_edges.isEmpty():
        clusters = connected_components(
            clusters.toDF("left", "right").unionByName(extra_edges), "left", "right"
        )

    with_representative = join_skewed(sketches, representatives, ["digest"], "left")
    labelled = join_skewed(
        with_representative, clusters.toDF("first", "class"), ["first"], "left"
    )
    component_id = when(is_matchable, coalesce("class", "first")).otherwise(
        col("doc_id")
    )
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        *alias_columns(n_shingles="size", component_id=component_id, kept=is_canonical),
    )


def _build_band_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of LSH buckets with more than one document, using each bucket's lowest ID as its leader."""
    width = config.band_registers * REGISTER_TYPE.itemsize
    bands = sequence(lit(0), lit(config.n_bands - 1))
    keys = transform(
        bands,
        lambda band: xxhash64(band, substring("registers", band * width + 1, width)),
    )
    members = sketches.select("doc_id", "size", explode(keys).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        *alias_columns(n_members=count("*"), leader=F.min("doc_id"))
    )
    return join_skewed(
        members, buckets.filter(col("n_members") > 1), ["bucket"]
    ).withColumn("reach", col("size"))


def _explode_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = [
                shingle_hashes(text, config.shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            ]
            doc_keys = batch.drop_columns("text").take(
                np.repeat(range(len(sets)), [len(hashes) for hashes in sets])
            )
            yield doc_keys.append_column(
                "element", pa.array(np.concatenate(sets).view(np.int64))
            )

    versions = texts.select(
        "doc_id", F.hash("text").alias("version"), "text"
    ).distinct()
    return versions.mapInArrow(
        explode_batches, "doc_id long, version int, element long"
    )


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, columns: list[str]
) -> DataFrame:
    for side in ("left", "right"):
        side_docs = documents.select("doc_id", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = join_skewed(pairs, side_docs, [side])
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that may meet the similarity threshold according to their sketches."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ("left", "right")
            registers = (
                binary_to_matrix(
                    batch[f"{side}_registers"], REGISTER_TYPE, config.n_registers
                )
                for side in sides
            )
            estimate = JointEstimate(
                *registers, *(batch[f"{side}_size"].to_numpy() for side in sides)
            )
            yield batch.select(sides).filter(
                estimate.may_reach(float(config.threshold))
            )

    return _join_pair_documents(pairs, sketches, ["size", "registers"]).mapInArrow(
        filter_batches, "left long, right long"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_shingle_set = lru_cache(maxsize=8)(shingle_set)

        def is_match(*pair_texts: bytes) -> bool:
            return meets_jaccard_threshold(
                *(
                    cached_shingle_set(text, config.shingle_words)
                    for text in pair_texts
                ),
                config.threshold,
            )

        for batch in split_batches(batches):
            mask = map(
                is_match,
                iter_utf8_bytes(batch["left_text"]),
                iter_utf8_bytes(batch["right_text"]),
            )
            yield batch.select(["left", "right"]).filter(list(mask))

    return _join_pair_documents(pairs, texts, ["text"]).mapInArrow(
        verify_batches, "left long, right long"
    )


def _link_unresolved_members(
    unresolved_groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_seeker", "descending")])
        cluster_ids = block["class"].to_numpy()
        n_probes = block["is_seeker"].to_numpy().sum()
        match_params = config.shingle_words, config.threshold
        edges = np.fromiter(
            find_connecting_edges(
                list(iter_utf8_bytes(block["text"])),
                cluster_ids,
                n_probes,
                *match_params,
            ),
            (np.int64, 2),
        )
        left, right = block["doc_id"].to_numpy()[edges].T
        return pa.table({"left": left, "right": right})

    block_fraction = greatest("size", lit(_MIN_WEIGHT_IN_BLOCK)) / config.block_shingles
    blocks = assign_blocks(
        unresolved_groups, "leader", "doc_id", col("is_seeker"), block_fraction
    )
    with_texts = join_skewed(blocks, texts.select("doc_id", "text"), ["doc_id"])
    return with_texts.groupBy("leader", "block").applyInArrow(
        find_block_edges, "left long, right long"
    )
