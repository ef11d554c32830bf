"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import random

from tenderlake.llm.merkle import edited_paragraphs, tree_similarity, merkle_tree
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_lines,
    get_executed_plan,
)


def compute_root_hash(text):
    def hash_node(kind, content):
        return hashlib.sha256(f"{kind}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf_hash := hash_node("paragraph", paragraph))
        sections += [""] if not paragraph or leaf_hash[0] in "01" else []
    return hash_node(
        "root", "".join(hash_node("section", hashes) for hashes in sections if hashes)
    )


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, old string, new string"
    )
    trees_df = pairs_df.withColumns(
        {"old": merkle_tree("old"), "new": merkle_tree("new")}
    )
    diff_df = trees_df.select(
        "n",
        tree_similarity("old", "new"),
        edited_paragraphs("new", "old"),
        edited_paragraphs("old", "new"),
    )
    return [row[1:] for row in sorted(diff_df.collect())]


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "\n".join(make_lines(random.Random(0), 20_000)),
    ]
    rows = [*enumerate(texts), *enumerate(texts)]
    roots_df = make_documents_df(spark, rows, "hash", "root").select(
        "doc_id", merkle_tree("text")["root"]
    )
    assert_same_rows(
        roots_df, [(doc_id, compute_root_hash(text)) for doc_id, text in rows]
    )
    assert len({compute_root_hash(text) for text in texts}) == len(
        {text or "" for text in texts}
    )
    assert not any(
        operator in get_executed_plan(roots_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_tree_diff_locates_edited_paragraphs(spark):
    old = make_lines(random.Random(1), 200)
    new = ["added", *old[:50], "changed", *old[51:120], *old[121:]]
    ((similarity, added, removed),) = compare_pairs(
        spark, [("\n".join(old), "\n".join(new))]
    )
    assert (added, removed) == ([0, 51], [50, 120])
    assert 0.98 < similarity < 1


def test_tree_diff_locates_edits_in_very_long_document(spark):
    old = [f"old {i}" for i in range(100_000)]
    new = [*old[:50_000], *(f"new {i // 2}" for i in range(50_000)), old[-1], old[-1]]
    ((_, added, removed),) = compare_pairs(spark, [("\n".join(old), "\n".join(new))])
    assert (added, removed) == (
        list(range(50_000, 100_000)),
        list(range(50_000, 99_999)),
    )


def test_similarity_is_fraction_of_shared_text(spark):
    first = "x" * 999
    second = "y" * 999
    third = "z" * 999
    pairs = [
        (None, ""),
        (first, second),
        (f"{first}\n{second}", f"{first}\n{third}"),
        ("a\nb", "b\na"),
    ]
    identical, disjoint, half_shared, reordered = (
        row[0] for row in compare_pairs(spark, pairs)
    )
    assert (identical, disjoint, round(half_shared, 2)) == (
        1,
        0,
        0.5,
    ) and 0 < reordered < 1


def test_similarity_counts_unchanged_text_in_edited_paragraph(spark):
    rng = random.Random(2)
    text, unrelated = (". ".join(make_lines(rng, 40)) for _ in range(2))
    middle = len(text) // 2
    pairs = [
        (text, f"added {text}"),
        (text, text[:middle] + unrelated[:middle]),
        (text, unrelated),
    ]
    shifted, half_shared, disjoint = (row[0] for row in compare_pairs(spark, pairs))
    assert 0.9 < shifted < 1 and 0.4 < half_shared <= 0.5 and disjoint == 0


def test_empty_input_returns_no_rows(spark):
    assert compare_pairs(spark, []) == []
