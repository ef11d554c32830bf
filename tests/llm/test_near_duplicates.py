"""Tests for SetSketch and near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)

from tenderlake.llm.buckets import (
    build_leader_pairs,
    build_prefix_buckets,
    with_bucket_leaders,
)
from tenderlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tenderlake.llm.setsketch import JointEstimate, merge, sketch_sets
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, make_sentence, words


def cluster_by_brute_force(rows):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        return (
            {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = rng.choice(["the", "of", *words(rng, 2)])
    return edited


def make_random_sets(*sizes):
    return np.split(
        np.random.default_rng(1).integers(0, 1 << 64, sum(sizes), np.uint64),
        np.cumsum(sizes)[:-1],
    )


def test_merged_sketches_equal_sketch_of_union():
    small, large = make_random_sets(3, 5000)
    first, second, union, empty = sketch_sets(
        [small, large, np.concatenate([small, large]), small[:0]], 160
    )
    assert (merge(first, second) == union).all()
    assert (merge(first, empty) == first).all()


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"),
    [(0, 50, 50), (300, 100, 0), (6, 1, 1), (9, 0, 0)],
)
def test_maximum_likelihood_estimate_approximates_jaccard(
    shared, only_first, only_second
):
    common, *exclusive = make_random_sets(shared, only_first, only_second)
    sets = [np.concatenate([common, elements]) for elements in exclusive]
    estimate = JointEstimate(
        *sketch_sets(sets, 4096)[:, None],
        *(np.array([len(elements)]) for elements in sets),
    )
    jaccard = shared / (shared + only_first + only_second)
    assert estimate.most_likely()[0] == pytest.approx(jaccard, abs=0.025)
    assert estimate.may_reach(0.75)[0] == (jaccard >= 0.75)


@pytest.mark.parametrize("crowd", [1, 16, 10_000])
def test_clusters_match_brute_force(spark, crowd):
    rng = random.Random(crowd)
    original, absent_original, chained, boilerplate = (
        words(rng, 120),
        words(rng, 90),
        words(rng, 80),
        make_sentence(rng, 13),
    )
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 8)))
        for _ in range(120)
    ]
    texts += [
        " ".join(apply_random_edits(rng, absent_original, rng.randint(2, 4)))
        for _ in range(60)
    ]
    texts += [
        " ".join(chained := apply_random_edits(rng, chained, 2)) for _ in range(25)
    ]
    texts += [
        f"{boilerplate} {make_sentence(rng, rng.randint(1, 6))}" for _ in range(80)
    ]
    texts += [make_sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += [
        "a b c d e f g h",
        "A B C\tD E F G",
        "a b c d e f",
        "É x",
        "é x",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    long_doc = words(rng, 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[5_000:]),
        " ".join(long_doc[:15_000]),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[:5], (None, texts[0]), (1 << 62, texts[1])]

    config = SimilarityConfig(crowd=crowd, block_shingles=4_000)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows, "size", "kept", "digest"), config
    )
    assert_same_rows(clusters_df, cluster_by_brute_force(rows))


def test_doc_id_with_two_texts_connects_both_clusters(spark):
    rng = random.Random(0)
    first, second = words(rng, 100), words(rng, 100)
    rows = [(5, " ".join(first)), (5, " ".join(second))]
    rows += [
        (doc_id, " ".join(apply_random_edits(rng, tokens, 1)))
        for doc_id, tokens in ((7, first), (3, second))
    ]
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(crowd=1)
        ),
        cluster_by_brute_force(rows),
    )


def test_candidate_pairs_are_linear_in_cluster_size_and_exclude_boilerplate(spark):
    def make_elements_df(first_id, shared, n_unique):
        unique_elements = transform(
            sequence(lit(1), lit(n_unique)), lambda i: xxhash64("id", i)
        )
        elements = explode(
            concat(lit(list(shared)).cast("array<long>"), unique_elements)
        )
        ids_df = spark.range(first_id, first_id + 5_000)
        return ids_df.select(
            col("id").alias("doc_id"),
            lit(0).alias("version"),
            elements.alias("element"),
        )

    threshold = Fraction(3, 4)
    buckets_df = build_prefix_buckets(
        make_elements_df(0, range(40), 2).unionByName(
            make_elements_df(5_000, range(100, 110), 4)
        ),
        threshold,
    )
    pairs_df = build_leader_pairs(with_bucket_leaders(buckets_df, threshold))
    assert_same_rows(pairs_df, [(0, doc_id) for doc_id in range(1, 5_000)])


def test_large_group_just_below_threshold_is_clustered_exactly(spark):
    """Variants of an absent original, each with two edits, match only if they share an edit position."""
    original = [f"w{i}" for i in range(110)]
    edit_positions = [(10, 20), (20, 30), (40, 50), (60, 70), (80, 90)]

    def make_variant(doc_id):
        return " ".join(
            f"own{doc_id}" if i in edit_positions[doc_id % 5] else word
            for i, word in enumerate(original)
        )

    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [(doc_id, make_variant(doc_id)) for doc_id in range(10_000)]
        )
    )
    assert_same_rows(
        clusters_df.groupBy("component_id").count(),
        [(0, 4_000), (2, 2_000), (3, 2_000), (4, 2_000)],
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [(3, "one text"), (2, "One  text"), (4, None), (5, None), (None, "one text")]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, *rows[:2]], "kept")
    )
    assert_same_rows(deduped_df, [(*row, "kept") for row in rows[1:]])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
