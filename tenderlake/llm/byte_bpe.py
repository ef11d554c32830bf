"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word is encoded by applying ranked merges, looked up in a map literal, to its bytes. Word frequencies are
computed first, and frequent words are encoded once into a bounded lookup table available to every task.
The remaining words are encoded inline, so documents are never shuffled.
"""

import base64
import re
import unicodedata
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log2,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tenderlake.functions.columns import ColumnOrName, alias_columns
from tenderlake.llm.expressions import nested_literal, let, let_no_copy
from tenderlake.llm.ranked_merges import MAX_SHORT_WORD_LENGTH, RankedMerges
from tenderlake.session import get_parallelism
from tenderlake.storage.scratch import materialize, materialize_result

# Pre-tokenization pattern used by the published byte-level vocabularies.
WORD_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_LOOKUP_WORD_LENGTH = 32
_SPLIT_MARKER = "\N{BLACK SCISSORS}"
# Spark map lookups are linear scans, so the lookup table is an array of small maps indexed by the word's hash.
_KEYS_PER_SLOT = 3
_CODE_POINT_LIMIT = 0x40000


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class ByteBpe:
    """Tokenizer for a trained vocabulary in which token ids are merge ranks and every token is reachable by merges."""

    def __init__(
        self, ranks: Mapping[bytes, int], word_pattern: str = WORD_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._pattern = _to_java_regex(word_pattern)
        self._merges = RankedMerges(ranks)
        self._byte_ids = nested_literal(
            [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        byte_pairs = {
            first * 256 + second for token in ranks for first, second in pairwise(token)
        }
        self._is_in_a_token = nested_literal(
            [int(pair in byte_pairs) for pair in range(256 * 256)], "array<tinyint>"
        )
        tokens_by_id = {
            rank: base64.b64encode(token).decode() for token, rank in ranks.items()
        }
        self._pieces = nested_literal(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            "array<binary>",
        )

    def encode(
        self, documents: DataFrame, *, output: str = "ids", table_words: int = 400_000
    ) -> DataFrame:
        """Add or replace the ``output`` column with the token ids of ``text``. Null text produces an empty array.

        Rows and other columns are unchanged. The lookup table sent to every task holds at most ``table_words``
        words, at about 70 bytes each including their ids. This limit affects performance only, not the result.
        """
        lookup_table = materialize_result(
            documents.sparkSession, lambda: self._word_table(documents, table_words)
        )
        n_slots = lookup_table.select(size("slots")).first()[0]

        def encode_words(slots: Column) -> Column:
            def lookup_or_encode(word: Column) -> Column:
                return coalesce(
                    get(slots, _hash_slot(word, n_slots))[word], self.encode_word(word)
                )

            return transform(self.words("text"), lookup_or_encode)

        with_lookup = documents.withColumn(output, lookup_table.scalar())
        return with_lookup.withColumn(
            output, flatten(let_no_copy(col(output), encode_words))
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to bytes, skipping out-of-vocabulary ids."""
        pieces = transform(ids, lambda token_id: get(self._pieces, token_id))
        # array_join copies bytes verbatim, even when a token ends in the middle of a multi-byte character.
        return array_join(pieces.cast("array<string>"), "").cast("binary")

    def words(self, text: ColumnOrName) -> Column:
        return regexp_extract_all(coalesce(text, lit("")), lit(self._pattern), 0)

    def encode_word(self, word: Column) -> Column:
        """Encode a single word as an array of token ids."""

        def encode_segment(segment: Column) -> Column:
            return self._merges.apply(
                transform(
                    split(segment, ""), lambda byte: self._byte_ids[F.ascii(byte)]
                )
            )

        # Decoding as Latin-1 gives exactly one character per byte.
        segments = let_no_copy(
            F.decode(word.cast("binary"), "ISO-8859-1"), self._independent_stretches
        )
        return flatten(transform(segments, encode_segment))

    def _independent_stretches(self, word: Column) -> Column:
        """Split a long word at byte pairs that occur in no token, since no merge can cross those boundaries."""

        def split_at_boundaries(word_bytes: Column) -> Column:
            def mark_boundary(byte: Column, index: Column) -> Column:
                pair = F.ascii(get(word_bytes, index - 1)) * 256 + F.ascii(byte)
                return when(
                    get(self._is_in_a_token, pair) == 0,
                    concat(lit(_SPLIT_MARKER), byte),
                ).otherwise(byte)

            return split(
                array_join(transform(word_bytes, mark_boundary), ""), _SPLIT_MARKER
            )

        return when(
            length(word) > MAX_SHORT_WORD_LENGTH,
            let(split(word, ""), split_at_boundaries),
        ).otherwise(array(word))

    def _word_table(self, documents: DataFrame, max_words: int) -> DataFrame:
        """Build a single-row lookup table whose ``slots`` array holds maps from the most frequent words to their ids."""
        spark = documents.sparkSession
        words = documents.select(explode(self.words("text")).alias("word"))
        # Spark groups high-cardinality keys faster as binary than as strings.
        short_words = words.select(col("word").cast("binary")).filter(
            length("word") <= MAX_LOOKUP_WORD_LENGTH
        )
        counts = materialize(
            short_words.groupBy("word")
            .count()
            .withColumn("word", col("word").cast("string"))
        )
        min_count, n_frequent = _find_frequency_cutoff(counts, max_words)
        n_slots = n_frequent // _KEYS_PER_SLOT + 1

        frequent = counts.filter(col("count") >= min_count).withColumn(
            "slot", _hash_slot(col("word"), n_slots)
        )
        all_slots = spark.range(n_slots).select(col("id").cast("int").alias("slot"))
        partitioned = frequent.unionByName(
            all_slots, allowMissingColumns=True
        ).repartition(get_parallelism(spark), "slot")
        # Sort each slot by descending frequency so that most lookups hit the first key.
        entry = when(isnotnull("word"), struct("count", "word"))
        slots = partitioned.groupBy("slot").agg(
            sort_array(collect_list(entry), asc=False)["word"].alias("words")
        )
        encoded = slots.withColumn("ids", transform("words", self.encode_word))
        sorted_slots = sort_array(collect_list(struct("slot", "words", "ids")))
        slot_maps = transform(
            sorted_slots, lambda slot: map_from_arrays(slot["words"], slot["ids"])
        )
        return encoded.agg(slot_maps.alias("slots"))


def _to_java_regex(pattern: str) -> str:
    """Adapt the pattern to match Unicode whitespace, and letters and numbers newer than the JVM's Unicode version."""
    categories = "".join(
        unicodedata.category(chr(code))[0] for code in range(_CODE_POINT_LIMIT)
    )
    for category in "LN":
        ranges = "".join(
            rf"\x{{{run.start():x}}}-\x{{{run.end() - 1:x}}}"
            for run in re.finditer(f"{category}+", categories)
        )
        pattern = pattern.replace(
            rf"\p{{{category}}}", rf"[\p{{{category}}}[\p{{Cn}}&&[{ranges}]]]"
        )
    return f"(?U){pattern}"


def _hash_slot(word: Column, n_slots: int) -> Column:
    return pmod(F.hash(word), lit(n_slots))


def _find_frequency_cutoff(counts: DataFrame, max_words: int) -> tuple[int, int]:
    """Return a minimum count that selects at most ``max_words`` words, and the number of words it selects."""
    freq_bin = floor(8 * log2("count"))
    histogram = (
        counts.groupBy(freq_bin)
        .agg(*alias_columns(greatest=F.max("count"), n_words=count("*")))
        .collect()
    )
    n_selected = 0
    for freq_bin in sorted(histogram, key=lambda freq_bin: -freq_bin.greatest):
        if n_selected + freq_bin.n_words > max_words:
            return freq_bin.greatest + 1, n_selected
        n_selected += freq_bin.n_words
    return 1, n_selected
