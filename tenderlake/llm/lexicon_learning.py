"""Learn a toxicity lexicon, including term weights and exception phrases, from labelled documents in any language.

Spark counts every word and stem by class, and those associated with the toxic class become candidates. Terms are
then selected greedily by marginal gain, which excludes benign words that only co-occur with toxic ones.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    inline,
    length,
    lit,
    split,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.batches import split_batches
from tenderlake.llm.folding import tokenize_folded
from tenderlake.llm.labelled import sample_training_examples
from tenderlake.llm.shingles import shingle_hashes
from tenderlake.llm.toxicity import (
    STEM_WILDCARD,
    Lexicon,
    TermMatcher,
    length_norm,
    join_with_boundaries,
)
from tenderlake.storage.scratch import materialize, scratch_scope

SHORTEST_STEM, LONGEST_STEM = 4, 8
# All weights are below 1, so a single match never flags a text as toxic.
WEIGHT_STEPS = np.array([0.25, 0.5, 0.75, 0.95])
MIN_GAIN = 0.3
MIN_EXCEPTION_DOCUMENTS = 3


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Learn a lexicon from up to ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label``, where 1 means toxic. ``max_terms`` limits both the number of
    candidate terms and the number of exception phrases. Duplicate texts count once. The lexicon is empty if there
    are no toxic examples.
    """
    with scratch_scope():
        examples = materialize(
            _normalize_examples(
                sample_training_examples(documents, labels, max_examples)
            )
        )
        candidates = _select_candidate_terms(examples, max_terms)
        matches = materialize(_find_term_matches(examples, candidates))
        exceptions = _find_exception_phrases(matches, max_terms)
        valid_matches = matches.filter(
            ~arrays_overlap("phrases", lit(exceptions).cast("array<string>"))
        )
        term_freqs = (
            valid_matches.groupBy("term", "example", "label")
            .agg(F.sum("share").alias("share"))
            .toArrow()
        )
    return Lexicon(_choose_terms(candidates, term_freqs), exceptions)


def _normalize_examples(examples: DataFrame) -> DataFrame:
    """Normalize and deduplicate the training examples.

    Returns ``example`` (the deduplication key), normalized ``text``, ``label`` and ``share`` (one word's
    length-normalized contribution to the score).
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_lists = [tokenize_folded(text) for text in batch["text"].to_pylist()]
            texts = [join_with_boundaries(tokens) for tokens in token_lists]
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "text": texts,
                    "share": [1 / length_norm(len(tokens)) for tokens in token_lists],
                    "least_shingle": [
                        shingle_hashes(text.encode(), 5)[:1].tobytes() for text in texts
                    ],
                }
            )

    normalized = examples.mapInArrow(
        normalize_batches, "label int, text string, share double, least_shingle binary"
    )
    by_example = normalized.groupBy(xxhash64("least_shingle", "label").alias("example"))
    return by_example.agg(
        F.min(struct("text", "label", "share")).alias("first")
    ).select("example", "first.*")


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return words and stems with a higher weighted frequency in toxic than clean examples, largest difference first."""

    def with_stems(word: Column) -> Column:
        lengths = range(SHORTEST_STEM, LONGEST_STEM + 1)
        stems = [
            when(length(word) > n, concat(substring(word, 1, n), lit(STEM_WILDCARD)))
            for n in lengths
        ]
        return array(word, *stems)

    words = examples.select(
        "label",
        "share",
        explode(array_distinct(split(trim("text"), " "))).alias("word"),
    )
    word_stats = words.groupBy("word").agg(
        *alias_columns(
            lean=F.sum((2 * col("label") - 1) * col("share")), n_toxic=F.sum("label")
        )
    )
    terms = word_stats.withColumn("term", explode(with_stems(col("word")))).filter(
        col("term") != ""
    )
    term_stats = terms.groupBy("term").agg(
        *alias_columns(lean=F.round(F.sum("lean"), 6), n_toxic=F.sum("n_toxic"))
    )
    toxic_terms = term_stats.filter((col("lean") > 0) & (col("n_toxic") > 1))
    top_terms = toxic_terms.orderBy(
        desc("lean"), length("term").desc(), desc("term")
    ).limit(max_terms)
    return [row.term for row in top_terms.collect()]


def _find_term_matches(examples: DataFrame, candidates: list[str]) -> DataFrame:
    """Return one row per match, with the candidate's index as ``term`` and the bigrams containing it as ``phrases``."""

    @arrow_udf("array<struct<term:int,phrases:array<string>>>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(candidates)
        term_ids = {term: term_id for term_id, term in enumerate(candidates)}
        match_type = pa.struct({"term": pa.int32(), "phrases": pa.list_(pa.string())})

        def find_matches(text: str) -> list[tuple[int, list[str]]]:
            return [
                (term_ids[match.term], _bigrams_at(text, match.start))
                for match in matcher.hits(text)
            ]

        for texts in batches:
            yield pa.array(
                [find_matches(text.as_py()) for text in texts], pa.list_(match_type)
            )

    return examples.select("example", "label", "share", inline(find_terms("text")))


def _bigrams_at(padded_text: str, start: int) -> list[str]:
    end = padded_text.index(" ", start + 1)
    prev_start = padded_text.rfind(" ", 0, start)
    next_end = padded_text.find(" ", end + 1)
    return [
        padded_text[left + 1 : right]
        for left, right in ((prev_start, end), (start, next_end))
        if min(left, right) >= 0
    ]


def _find_exception_phrases(matches: DataFrame, max_phrases: int) -> list[str]:
    """Return the bigrams around matched terms that occur in several clean examples and no toxic ones."""
    phrases = matches.select(
        "example", "label", explode("phrases").alias("phrase")
    ).groupBy("phrase")
    counts = phrases.agg(
        *alias_columns(n_examples=count_distinct("example"), any_toxic=F.max("label"))
    )
    clean_phrases = counts.filter(
        (col("any_toxic") == 0) & (col("n_examples") >= MIN_EXCEPTION_DOCUMENTS)
    )
    return [
        row.phrase
        for row in clean_phrases.orderBy(desc("n_examples"), "phrase")
        .limit(max_phrases)
        .collect()
    ]


def _loss(scores: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Compute the per-example loss.

    Higher scores give diminishing returns on toxic examples. Clean examples are barely penalized until their score
    approaches 1.
    """
    return np.where(
        is_toxic, 1 / (1 + 0.3 * scores), 0.5 * np.minimum(scores**3, scores)
    )


def _choose_terms(candidates: list[str], term_freqs: pa.Table) -> Mapping[str, float]:
    """Greedily select the terms and weights that reduce the loss most, skipping terms that overlap a selected one."""
    term_freqs = term_freqs.sort_by([("term", "ascending"), ("example", "ascending")])
    offsets = np.searchsorted(
        term_freqs["term"].to_numpy(), np.arange(len(candidates) + 1)
    )
    example_indices = np.unique(term_freqs["example"].to_numpy(), return_inverse=True)[
        1
    ]
    freqs = term_freqs["share"].to_numpy()
    is_toxic = term_freqs["label"].to_numpy() == 1
    scores = np.zeros(len(example_indices))
    weights = {}

    # Lazy greedy: gains only decrease as terms are selected, so re-evaluate a term only when it tops the heap.
    heap = [(-np.inf, term_id) for term_id in range(len(candidates))]
    while heap:
        term_id = heapq.heappop(heap)[1]
        term, rows = candidates[term_id], slice(offsets[term_id], offsets[term_id + 1])
        old_scores = scores[example_indices[rows]]
        new_scores = old_scores + np.outer(WEIGHT_STEPS, freqs[rows])
        gains = (
            (_loss(old_scores, is_toxic[rows]) - _loss(new_scores, is_toxic[rows]))
            .sum(axis=1)
            .round(6)
        )
        if gains.max() < MIN_GAIN or any(
            _stem_covers(term, other) or _stem_covers(other, term) for other in weights
        ):
            continue
        if heap and (-gains.max(), term_id) > heap[0]:
            heapq.heappush(heap, (-gains.max(), term_id))
        else:
            weights[term] = float(WEIGHT_STEPS[gains.argmax()])
            scores[example_indices[rows]] = new_scores[gains.argmax()]
    return weights


def _stem_covers(term: str, other: str) -> bool:
    return term.endswith(STEM_WILDCARD) and other.startswith(
        term.removesuffix(STEM_WILDCARD)
    )
