"""Word shingles: n-grams of words split on ASCII whitespace, with ASCII letters lowercased."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tenderlake.llm.hashing import ngram_hashes, sorted_distinct, word_hashes


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of length ``n_words``. A shorter text has one, and a text with no words has none."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(n_words, len(words))))))


def shingle_hashes(text: bytes, n_words: int) -> np.ndarray:
    """Return the hashes of the text's ``shingle_set`` in ascending order."""
    words = text.lower().split()
    return sorted_distinct(
        ngram_hashes(word_hashes(words), max(1, min(n_words, len(words))))
    )


def meets_jaccard_threshold(first: set, second: set, threshold: Fraction) -> bool:
    """Check whether the Jaccard similarity of two sets is at least ``threshold``. Empty sets never match."""
    overlap = len(first & second)
    return overlap > 0 and overlap >= threshold * (len(first) + len(second) - overlap)


def find_connecting_edges(
    texts: Sequence[bytes],
    cluster_ids: np.ndarray,
    n_queries: int,
    n_words: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Match the first ``n_queries`` texts against the rest, yielding only the edges needed to connect their clusters.

    Each shingle toggles one bit in its text's bitmap, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference (Sandes et al., Information Systems 88, 2020). This filter prunes most
    pairs in a few nanoseconds each, and pairs already in the same cluster are never verified.
    """
    sets = [shingle_hashes(text, n_words) for text in texts]
    sizes = np.array([len(hashes) for hashes in sets])
    cluster_ids = cluster_ids.copy()
    n_bits = 64 * (1 + int(sizes.mean()) // 16)
    toggle_counts = (
        np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits)
        for hashes in sets
    )
    bitmaps = np.array([np.packbits(counts & 1) for counts in toggle_counts]).view(
        np.uint64
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    for query in range(n_queries):
        hamming = np.bitwise_count(bitmaps[n_queries:] ^ bitmaps[query]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (
            hamming * max_diff_ratio.denominator
            <= (sizes[n_queries:] + sizes[query]) * max_diff_ratio.numerator
        )
        candidates = n_queries + np.flatnonzero(
            may_match & (cluster_ids[n_queries:] != cluster_ids[query])
        )
        query_shingles = (
            shingle_set(texts[query], n_words) if len(candidates) else set()
        )
        for candidate in candidates:
            if cluster_ids[candidate] != cluster_ids[query] and meets_jaccard_threshold(
                query_shingles, shingle_set(texts[candidate], n_words), threshold
            ):
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[query]
                yield query, candidate
