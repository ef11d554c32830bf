"""Fingerprint documents as three-level Merkle trees: root, sections and paragraphs.

Equal roots mean equal texts. When roots differ, following the differing branches locates the edited paragraphs.
Every function returns a native Spark column expression, so fingerprinting needs no shuffle and stays in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from tenderlake.functions.columns import ColumnOrName, as_column, alias_columns
from tenderlake.llm.expressions import (
    run_elements,
    indices,
    let,
    run_positions,
    runs_from_starts,
    total,
)

# A paragraph whose hash matches (one in eight) ends its section, so long texts without blank lines are split too.
_SECTION_BOUNDARY_PATTERN = "^[01]"

# Phrase splitting restarts at each sentence, so an edit only shifts phrase boundaries within its own sentence.
_PHRASE = "[^.!?。]{8,24}"
_LENGTH_BITS = 5


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the text's Merkle tree: a struct of ``root``, ``sections`` (``hash``, ``first``, ``count``) and ``paragraphs``.

    Paragraphs are split on ``\\n``. A section ends after an empty paragraph or one whose hash matches the boundary
    pattern, so an edit does not shift other boundaries. Hashes are hex-encoded SHA-256 and cover the full text
    without truncation. Null is treated as empty text: one section with one empty paragraph. Each paragraph has a
    ``hash``, ``n_chars`` and short hashes of its ``phrases``, which measure how much of it is unchanged by an edit.
    """

    def build_leaf(paragraph: Column) -> Column:
        digest = _node_hash("paragraph", paragraph)
        return struct(
            *alias_columns(
                hash=digest, n_chars=length(paragraph), phrases=_hash_phrases(paragraph)
            )
        )

    def build_tree(paragraphs: Column) -> Column:
        def with_root(sections: Column) -> Column:
            root = _node_hash("root", array_join(sections["hash"], ""))
            return struct(
                *alias_columns(root=root, sections=sections, paragraphs=paragraphs)
            )

        return let(_build_sections(paragraphs), with_root)

    return let(transform(split(coalesce(text, lit("")), "\n"), build_leaf), build_tree)


def tree_similarity(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Compute the Dice similarity of two trees' distinct nodes, weighting paragraphs by length.

    Phrase overlap is used instead when it covers more text than node overlap, e.g. after edits within paragraphs.
    The result is 1 only for identical texts, and 0 for texts with no paragraph or phrase in common.
    """
    trees = as_column(tree), as_column(other)
    common_phrases = array_intersect(
        *(flatten(tree_col["paragraphs"]["phrases"]) for tree_col in trees)
    )
    phrase_overlap = total(
        transform(
            common_phrases, lambda phrase: phrase.bitwiseAND((1 << _LENGTH_BITS) - 1)
        )
    )

    def sum_weights(nodes: Column) -> Column:
        return total(
            transform(nodes, lambda node: substring_index(node, " ", -1).cast("long"))
        )

    def compute_dice(node_sets: Column) -> Column:
        node_overlap = sum_weights(array_intersect(node_sets[0], node_sets[1]))
        return (
            2
            * greatest(node_overlap, phrase_overlap)
            / (sum_weights(node_sets[0]) + sum_weights(node_sets[1]))
        )

    return let(array(*map(_weighted_nodes, trees)), compute_dice)


def edited_paragraphs(tree: ColumnOrName, original: ColumnOrName) -> Column:
    """Return the 0-based indices of the paragraphs in ``tree`` that were added or changed relative to ``original``.

    Only sections missing from the other tree are inspected. Swap the arguments to get the removed paragraphs.
    """
    tree, original = as_column(tree), as_column(original)

    def find_candidate_paragraphs(source: Column, other: Column) -> Column:
        changed_sections = _unmatched_positions(
            source["sections"], indices(source["sections"]), other["sections"]["hash"]
        )
        return flatten(
            transform(changed_sections, lambda i: run_positions(source["sections"][i]))
        )

    original_hashes = transform(
        find_candidate_paragraphs(original, tree),
        lambda i: original["paragraphs"][i]["hash"],
    )
    return _unmatched_positions(
        tree["paragraphs"], find_candidate_paragraphs(tree, original), original_hashes
    )


def _unmatched_positions(nodes: Column, positions: Column, hashes: Column) -> Column:
    """Return the sorted ``positions`` whose node hash is not in ``hashes``.

    A single sort places each hash directly before its matching nodes, avoiding the quadratic cost of a separate
    search per node.
    """

    def find_unmatched(sorted_entries: Column) -> Column:
        def starts_run(index: Column) -> Column:
            return ~sorted_entries[index]["hash"].eqNullSafe(
                get(sorted_entries, index - 1)["hash"]
            )

        hash_runs = runs_from_starts(
            F.filter(indices(sorted_entries), starts_run), size(sorted_entries)
        )
        unmatched_runs = F.filter(
            hash_runs, lambda run: sorted_entries[run["first"]]["at"] >= 0
        )
        return sort_array(
            flatten(
                transform(
                    unmatched_runs, lambda run: run_elements(sorted_entries, run)["at"]
                )
            )
        )

    hash_entries = transform(
        hashes, lambda digest: struct(*alias_columns(hash=digest, at=lit(-1)))
    )
    node_entries = transform(
        positions, lambda i: struct(*alias_columns(hash=nodes[i]["hash"], at=i))
    )
    return let(sort_array(concat(hash_entries, node_entries)), find_unmatched)


def _node_hash(node_type: str, content: Column) -> Column:
    """Hash the content with a node type prefix (domain separation), so text cannot collide with a list of hashes."""
    return sha2(concat(lit(f"{node_type}:"), content), 256)


def _hash_phrases(paragraph: Column) -> Column:
    """Encode each phrase as a long, with its hash in the high bits and its length in the low bits."""
    phrases = regexp_extract_all(paragraph, lit(_PHRASE), 0)
    return transform(
        phrases,
        lambda phrase: shiftleft(xxhash64(phrase), _LENGTH_BITS) + length(phrase),
    )


def _build_sections(paragraphs: Column) -> Column:
    def starts_section(index: Column) -> Column:
        previous = get(paragraphs, index - 1)
        return (
            (index == 0)
            | (previous["n_chars"] == 0)
            | previous["hash"].rlike(_SECTION_BOUNDARY_PATTERN)
        )

    def build_section(run: Column) -> Column:
        hashes = array_join(run_elements(paragraphs, run)["hash"], "")
        return struct(
            *alias_columns(
                hash=_node_hash("section", hashes),
                first=run["first"],
                count=run["count"],
            )
        )

    return transform(
        runs_from_starts(
            F.filter(indices(paragraphs), starts_section), size(paragraphs)
        ),
        build_section,
    )


def _weighted_nodes(tree: Column) -> Column:
    """Encode each distinct node as a ``"<hash> <weight>"`` string, because Spark intersects string arrays by hashing."""
    internal_hashes = array_append(tree["sections"]["hash"], tree["root"])
    internal_nodes = transform(internal_hashes, lambda node: concat(node, lit(" 1")))
    leaves = transform(
        tree["paragraphs"],
        lambda leaf: concat_ws(" ", leaf["hash"], leaf["n_chars"] + 1),
    )
    return array_union(internal_nodes, leaves)
