"""Score toxicity as the total weight of the lexicon terms in a text, normalized by its length.

All terms and exception phrases are matched in a single Aho-Corasick pass over the folded text.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tenderlake.llm.folding import tokenize_folded

STEM_WILDCARD = "*"
BASELINE_WORD_COUNT = 100


def length_norm(n_words: int) -> float:
    """Return the divisor for term weights. It grows with the square root of the length to limit dilution by padding."""
    return math.sqrt(max(1.0, n_words / BASELINE_WORD_COUNT))


class TermMatch(NamedTuple):
    term: str
    start: int
    end: int


class TermMatcher:
    """Finds terms in folded text. A term is a word or a phrase; a trailing ``*`` matches any suffix."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for entries, is_exception in ((terms, False), (exceptions, True)):
            for entry in entries:
                if words := tokenize_folded(entry):
                    key = (
                        join_with_boundaries(words).rstrip()
                        if entry.endswith(STEM_WILDCARD)
                        else join_with_boundaries(words)
                    )
                    self._automaton.add_word(key, (entry, len(key), is_exception))
        self._automaton.make_automaton()

    def hits(self, padded_text: str) -> list[TermMatch]:
        """Return all term matches, excluding those that start inside an exception phrase."""
        matches, excluded_positions = [], set()
        for end_index, (entry, length, is_exception) in (
            self._automaton.iter(padded_text) if len(self._automaton) else ()
        ):
            if is_exception:
                excluded_positions.update(range(end_index + 1 - length, end_index))
            else:
                matches.append(TermMatch(entry, end_index + 1 - length, end_index + 1))
        return [match for match in matches if match.start not in excluded_positions]

    def counts(self, words: list[str]) -> Counter[str]:
        return Counter(match.term for match in self.hits(join_with_boundaries(words)))


def join_with_boundaries(words: list[str]) -> str:
    """Join words with a space on either side of each, so the automaton can match word boundaries."""
    return f" {' '.join(words)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and the exception phrases in which they are ignored.

    A text of up to ``BASELINE_WORD_COUNT`` words is toxic when its total weight is at least 1.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where 0.5 or more is toxic. Null, empty or unmatched text scores 0."""

        @arrow_udf("double")
        def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = TermMatcher(self.weights, self.exceptions)
            for texts in batches:
                raw_scores = np.array(
                    [
                        self._load(matcher, tokenize_folded(text.as_py()))
                        for text in texts
                    ],
                    np.float64,
                )
                yield pa.array(raw_scores / (1 + raw_scores))

        return toxicity_score(text)

    def _load(self, matcher: TermMatcher, words: list[str]) -> float:
        return sum(
            self.weights[term] * n for term, n in matcher.counts(words).items()
        ) / length_norm(len(words))
