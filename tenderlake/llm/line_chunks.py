"""Deduplicate runs of lines across a corpus, such as licences, disclaimers and syndicated passages.

Content-defined chunking splits each text wherever a rolling hash over the last few line hashes hits zero.
Boundaries depend only on those lines, so a long passage is split the same way wherever it appears. A short passage
may contain no boundary, so the shortest passages starting and ending at each line are also chunks. These overlap
and cover a repeated passage regardless of its context. Chunks with a duplicate hash are compared byte by byte, and
all but the first occurrence are removed. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns, quoted
from tenderlake.llm.expressions import (
    run_elements,
    indices,
    let,
    run_positions,
    runs_from_starts,
)
from tenderlake.operators.joins import hint_large_lookup, join_skewed
from tenderlake.storage.scratch import materialize, materialize_result


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks.

    The rolling hash spans ``window_lines`` lines and hits zero once every ``lines_per_cut`` lines on average. A
    passage is one or more lines totalling at least ``passage_words`` words; duplicate passages are detected
    regardless of chunk boundaries. A chunk with fewer than ``least_chars`` non-whitespace characters, such as blank
    lines or closing braces, is never removed on its own. The full text is also a chunk, so an exact duplicate
    leaves no such fragments behind.
    """

    window_lines: int = 2
    lines_per_cut: int = 2
    passage_words: int = 50
    least_chars: int = 40

    def chunks(self, lines: Column) -> Column:
        """Return the 0-based ``first`` line and line ``count`` of every chunk eligible for removal."""
        full_span = array(struct(*alias_columns(first=lit(0), count=size(lines))))
        parts = F.filter(
            runs_from_starts(self.cuts(lines), size(lines)),
            lambda chunk: chunk["count"] < size(lines),
        )
        content_chunks = F.filter(
            concat(full_span, parts), lambda chunk: chunk["count"] > 1
        )
        min_chars_pattern = rf"^(?:\s*+\S){{{self.least_chars}}}"

        def drop_short_chunks(chunks: Column) -> Column:
            return F.filter(
                chunks, lambda chunk: _chunk_text(lines, chunk).rlike(min_chars_pattern)
            )

        passages = self.passages(lines)
        if self.passage_words < self.least_chars:
            passages = drop_short_chunks(passages)
        return transform(
            array_distinct(
                _encode_chunks(concat(drop_short_chunks(content_chunks), passages))
            ),
            _decode_chunk,
        )

    def passages(self, lines: Column) -> Column:
        """Return ``first`` and ``count`` for the shortest passages starting and ending at each non-blank line.

        Each passage is emitted both with and without the blank lines adjacent to that line. Treating consecutive
        blank lines as one gap keeps the cost linear in the gap's length. The result may contain duplicates.
        """

        def repeat_index_per_word(line: Column, index: Column) -> Column:
            return array_repeat(
                index, least(regexp_count(line, lit(r"\S+")), lit(self.passage_words))
            )

        def find_shortest_passages(word_to_line: Column) -> Column:
            def follows_line_break(word_index: Column) -> Column:
                return ~get(word_to_line, word_index).eqNullSafe(
                    get(word_to_line, word_index - 1)
                )

            def build_spans_at_break(word_index: Column) -> Column:
                offsets = (-self.passage_words, -1, 0, self.passage_words - 1)
                start, prev_line, next_line, end = (
                    get(word_to_line, word_index + offset) for offset in offsets
                )
                gap_start = coalesce(prev_line + 1, lit(0))
                gap_end = coalesce(next_line, size(lines)) - 1
                spans = (
                    (start, prev_line),
                    (start, gap_end),
                    (gap_start, end),
                    (next_line, end),
                )
                return array(
                    *(
                        struct(*alias_columns(first=first, count=last - first + 1))
                        for first, last in spans
                    )
                )

            breaks = F.filter(sequence(lit(0), size(word_to_line)), follows_line_break)
            return F.filter(
                flatten(transform(breaks, build_spans_at_break)),
                lambda run: run["count"].isNotNull(),
            )

        return let(
            flatten(transform(lines, repeat_index_per_word)), find_shortest_passages
        )

    def cuts(self, lines: Column) -> Column:
        """Return the 0-based start line of each chunk, skipping boundaries that would create a single-line chunk."""

        def flag_boundaries(hashes: Column) -> Column:
            def has_boundary_before(_: Column, index: Column) -> Column:
                rolling_hash = lit(0).cast("long")
                for offset in range(self.window_lines, 0, -1):
                    rotated = shiftleft(rolling_hash, 1).bitwiseOR(
                        shiftrightunsigned(rolling_hash, 63)
                    )
                    rolling_hash = rotated.bitwiseXOR(get(hashes, index - offset))
                return pmod(rolling_hash, lit(self.lines_per_cut)).eqNullSafe(0) & (
                    index > 1
                )

            return transform(hashes, has_boundary_before)

        def select_chunk_starts(is_boundary: Column) -> Column:
            def starts_chunk(index: Column) -> Column:
                return (index == 0) | (
                    is_boundary[index]
                    & ~get(is_boundary, index - 1)
                    & (index < size(is_boundary) - 1)
                )

            return F.filter(indices(is_boundary), starts_chunk)

        return let(
            let(transform(lines, lambda line: xxhash64(line)), flag_boundaries),
            select_chunk_starts,
        )


def remove_repeated_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    *,
    drop_emptied: bool = False,
    report: bool = False,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence and preserving all other columns.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the text. Lines are split on ``\\n``.
    Texts with nothing to remove, including null and empty ones, are unchanged. Rows with the same ID and text are
    treated as one document and get the same result. ``drop_emptied`` drops documents whose lines are all removed.
    ``report`` adds or replaces ``removed_lines``, the 0-based indices of the lines removed from the original text.
    """
    texts = documents.select(*alias_columns(document=_document_key(), text="text"))
    removals = materialize_result(
        documents.sparkSession, lambda: _find_duplicate_lines(texts, config)
    )
    keyed_rows = documents.select(
        *alias_columns(document=_document_key(), row=struct("*"))
    )
    joined = keyed_rows.join(hint_large_lookup(removals), "document", "left")

    lines = split("row.text", "\n")
    removed = col("removed_lines")
    if drop_emptied:
        joined = joined.filter(removed.isNull() | (size(removed) < size(lines)))
    remaining = let(
        lines,
        lambda arr: transform(array_except(indices(arr), removed), lambda i: arr[i]),
    )
    text = when(removed.isNull(), col("row.text")).otherwise(
        array_join(remaining, "\n")
    )
    columns = {name: col(f"row.{quoted(name)}") for name in documents.columns} | {
        "text": text
    }
    if report:
        columns["removed_lines"] = coalesce(removed, array().cast("array<int>"))
    return joined.select([column.alias(name) for name, column in columns.items()])


def _document_key() -> Column:
    """Return the key used to identify and order documents."""
    return struct("doc_id", xxhash64("text").alias("version"))


def _encode_chunks(chunks: Column) -> Column:
    """Pack each chunk into a long so Spark's array set operations use hashing instead of pairwise comparison."""
    return transform(
        chunks,
        lambda chunk: shiftleft(chunk["count"].cast("long"), 32) + chunk["first"],
    )


def _decode_chunk(number: Column) -> Column:
    first = number.bitwiseAND(0xFFFFFFFF)
    count = shiftright(number, 32)
    return struct(*alias_columns(first=first.cast("int"), count=count.cast("int")))


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return array_join(run_elements(lines, chunk), "\n")


def _hash_of(lines: Column, chunk: Column) -> Column:
    return xxhash64(run_elements(lines, chunk))


def _find_duplicate_lines(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return ``document`` and its sorted ``removed_lines`` for each document with lines to remove."""
    candidates = materialize(_find_candidate_chunks(texts, config))

    def with_bytes(lines: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: struct(
                *alias_columns(chunk=chunk, bytes=_chunk_text(lines, chunk))
            ),
        )

    candidate_texts = texts.join(hint_large_lookup(candidates), "document")
    chunk_texts = candidate_texts.select(
        "document", inline(let(split("text", "\n"), with_bytes))
    )
    first_occurrences = (
        chunk_texts.groupBy("bytes")
        .agg(F.min(struct("document", "chunk")).alias("first"))
        .select("first.*")
    )
    retained_chunks = first_occurrences.groupBy("document").agg(
        collect_list("chunk").alias("staying")
    )

    def get_line_indices(number: Column) -> Column:
        return run_positions(_decode_chunk(number))

    all_chunks = _encode_chunks(col("chunks"))
    duplicate_chunks = coalesce(
        array_except(all_chunks, _encode_chunks(col("staying"))), all_chunks
    )
    removed = sort_array(
        array_distinct(flatten(transform(duplicate_chunks, get_line_indices)))
    )
    affected_docs = candidates.join(retained_chunks, "document", "left").filter(
        ~size("chunks").eqNullSafe(size("staying"))
    )
    return affected_docs.select("document", removed.alias("removed_lines"))


def _find_candidate_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each ``document`` with its candidate duplicate ``chunks``, shuffling hashes rather than text."""

    def with_hashes(lines: Column) -> Column:
        def hash_chunk(chunk: Column) -> Column:
            return struct(*alias_columns(chunk=chunk, hash=_hash_of(lines, chunk)))

        return transform(config.chunks(lines), hash_chunk)

    hashes = materialize(
        texts.select("document", inline(let(split("text", "\n"), with_hashes)))
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter(col("count") > 1)
    candidates = join_skewed(hashes, duplicate_hashes, ["hash"], "semi")
    return candidates.groupBy("document").agg(collect_set("chunk").alias("chunks"))
