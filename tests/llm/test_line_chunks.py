"""Tests for line-chunk deduplication against a sequential reference implementation."""

import random
from itertools import pairwise, product

import xxhash
from pyspark.sql.functions import lit

from tenderlake.llm import line_chunks
from tenderlake.llm.line_chunks import remove_repeated_chunks
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_lines,
    get_executed_plan,
    make_sentence,
)


def split_reference_passages(text_lines):
    n_words = [len(line.split()) for line in text_lines]
    passages = set()
    line_indices = range(len(text_lines))
    for anchor, step in product(line_indices, (1, -1)):
        if (
            not n_words[anchor]
            and anchor - step in line_indices
            and not n_words[anchor - step]
        ):
            continue
        i, total = anchor, n_words[anchor]
        while total < 50 and i + step in line_indices:
            i += step
            total += n_words[i]
        if total >= 50:
            passages.add(range(min(anchor, i), max(anchor, i) + 1))
    return passages


def split_reference_chunks(text_lines):
    hashes = [xxhash.xxh64_intdigest(line, seed=42) for line in text_lines]
    is_zero = [
        i > 1 and (hashes[i - 2] >> 63 ^ hashes[i - 1]) % 2 == 0
        for i in range(len(hashes))
    ]
    boundaries = [
        0,
        *(i for i in range(1, len(hashes) - 1) if is_zero[i] and not is_zero[i - 1]),
        len(hashes),
    ]
    chunks = [
        range(start, end)
        for start, end in sorted({(0, len(hashes)), *pairwise(boundaries)})
        if end - start > 1
    ]
    chunks = sorted(
        {*chunks, *split_reference_passages(text_lines)}, key=lambda chunk: chunk.start
    )
    return [
        chunk
        for chunk in chunks
        if sum(len("".join(text_lines[i].split())) for i in chunk) >= 40
    ]


def clean_sequentially(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        text_lines, removed = (text or "").split("\n"), set()
        for chunk in split_reference_chunks(text_lines):
            content = tuple(text_lines[i] for i in chunk)
            removed.update(chunk if content in seen else ())
            seen.add(content)
        remaining = "\n".join(
            line for i, line in enumerate(text_lines) if i not in removed
        )
        results[doc_id] = (doc_id, text and remaining, sorted(removed))
    return [results[doc_id] for doc_id, _ in rows]


def make_repetitive_corpus():
    rng = random.Random(0)
    passages = [
        make_lines(rng, 2),
        make_lines(rng, 7),
        make_lines(rng, 30),
        [make_sentence(rng, 60)],
        ["", "}", "", "}"] * 3,
    ]
    texts = [
        "\n".join(
            [
                *make_lines(rng, rng.randint(0, 4)),
                *rng.choice(passages),
                *make_lines(rng, rng.randint(0, 4)),
            ]
        )
        for _ in range(300)
    ]
    texts += [
        "\n".join(make_lines(rng, 2_000) * 10),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    return [*rows, *rows[:20], (None, texts[0])]


def test_keeps_only_first_occurrence_of_duplicate_chunks(spark):
    rows = make_repetitive_corpus()
    deduped_df = remove_repeated_chunks(make_documents_df(spark, rows), report=True)
    assert_same_rows(deduped_df, clean_sequentially(rows))
    assert "Python" not in get_executed_plan(
        deduped_df
    ) and "Arrow" not in get_executed_plan(deduped_df)


def test_fully_deduplicates_very_long_document(spark):
    rows = [(1, "\n".join(make_lines(random.Random(3), 50_000) * 3))]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows), report=True),
        clean_sequentially(rows),
    )


def test_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_hash_of", lambda text_lines, chunk: lit(0))
    rows = make_repetitive_corpus()[:100]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows), report=True),
        clean_sequentially(rows),
    )


def test_deduplicates_passage_at_any_offset_and_keeps_unique_lines(spark):
    rng = random.Random(1)
    passage = make_lines(rng, 60)
    unique_lines = [make_lines(rng, offset + 3) for offset in range(12)]
    rows = [
        (offset, "\n".join([*lines[:offset], *passage, *lines[offset:]]))
        for offset, lines in enumerate(unique_lines)
    ]
    first, *rest = sorted(
        remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    )
    assert first == rows[0]
    for offset, text in rest:
        assert (
            set(unique_lines[offset]) <= set(text.split("\n"))
            and len(set(passage) & set(text.split("\n"))) < 15
        )


def test_fully_removes_short_duplicate_passage_in_any_context(spark):
    rng, rows, expected = random.Random(4), [], []
    layouts = [
        [25, 25],
        [49, 1],
        [1, 1, 48, 30, 1, 1],
        [60, 0, 0, 0, 60],
        [1] * 50,
        *([18] * n for n in range(3, 11)),
    ]
    for words_per_line in layouts * 10:
        passage = [make_sentence(rng, n_words) for n_words in words_per_line]
        for is_duplicate in (False, True):
            before = make_lines(rng, rng.randint(0, 5))
            after = make_lines(rng, rng.randint(0, 5))
            rows.append((len(rows), "\n".join([*before, *passage, *after])))
            expected.append(
                (rows[-1][0], "\n".join([*before, *after]))
                if is_duplicate
                else rows[-1]
            )
    assert_same_rows(remove_repeated_chunks(make_documents_df(spark, rows)), expected)


def test_deduplicates_passage_spanning_many_blank_lines(spark):
    rng = random.Random(5)
    passage = [make_sentence(rng, 30), *[""] * 50_000, make_sentence(rng, 30)]
    unique_lines = make_lines(rng, 4)
    rows = [
        (1, "\n".join([unique_lines[0], *passage, unique_lines[1]])),
        (2, "\n".join([unique_lines[2], *passage, unique_lines[3]])),
    ]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        [rows[0], (2, "\n".join(unique_lines[2:]))],
    )


def test_preserves_extra_columns_and_drops_emptied_documents(spark):
    text = "\n".join(make_lines(random.Random(2), 9))
    extra_cols = ("document", "row", "removed_lines", "a.b")
    rows = [(1, text), (2, text), (3, ""), (4, None)]
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, rows, *extra_cols), drop_emptied=True
    )
    assert deduped_df.columns == ["doc_id", "text", *extra_cols]
    assert_same_rows(deduped_df, [(*row, *extra_cols) for row in rows if row[0] != 2])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
