"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import string

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, map_keys, transform

from tenderlake.llm.byte_bpe import ByteBpe, read_ranks
from tenderlake.llm.ranked_merges import MAX_SHORT_WORD_LENGTH, RankedMerges
from tenderlake.llm.vocabularies import tokenizer_file
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, make_sentence

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("table_words", [0, 300, 400_000])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, table_words):
    rng = random.Random(table_words)
    alphabet = "aab  'stl\n\t\r\x0b\x1c\x85\xa0 ᠎﻿09٣½=-.éßЖ字😀́\U00031350\U00011f50ࡰ"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
        make_sentence(rng, 20_000),
    ]
    texts += [
        "a" * 50_001,
        " " * 999 + "x",
        "ha" * 777,
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]

    bpe = ByteBpe(ranks)
    encoded_df = bpe.encode(
        make_documents_df(spark, rows, "word", "ids"), table_words=table_words
    )
    reference = tiktoken.Encoding(
        "test", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    results = encoded_df.withColumn("decoded", bpe.decode("ids")).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert (row.decoded, row.word) == ((row.text or "").encode(), "word")


def test_merges_apply_at_any_position_without_array_search(spark):
    merges = RankedMerges({b"a": 0, b"b": 1, b"bb": 2, b"abb": 3})
    assert "array_position" not in str(merges.apply(col("ids")))
    lengths = (3, MAX_SHORT_WORD_LENGTH, MAX_SHORT_WORD_LENGTH + 1)
    cases = [
        ([0] * (length - 2) + [1, 1], [0] * (length - 3) + [3]) for length in lengths
    ]
    df = spark.createDataFrame(
        [*cases, ([1] * 5, [2, 2, 1]), ([1], [1])],
        "ids array<int>, expected array<int>",
    )
    for row in df.withColumn("merged", merges.apply(col("ids"))).collect():
        assert row.merged == row.expected


def test_min_rank_is_computed_once_per_merge():
    merge_expr = str(RankedMerges({b"a": 0, b"aa": 1}).apply(col("ids")))
    # One occurrence in the short-word fold and one in the long-word fold.
    assert merge_expr.count("array_min(") == 2


def test_word_table_slots_are_sorted_by_descending_frequency(spark):
    counts = {
        f" {letter}": 1 + i * 7 % 52 for i, letter in enumerate(string.ascii_letters)
    }
    corpus_df = make_documents_df(
        spark, enumerate(word * count for word, count in counts.items())
    )
    word_table_df = ByteBpe({bytes([byte]): byte for byte in range(256)})._word_table(
        corpus_df, 100
    )
    slots = word_table_df.select(
        transform("slots", lambda slot: map_keys(slot))
    ).first()[0]
    assert sorted(word for slot in slots for word in slot) == sorted(counts)
    assert all(slot == sorted(slot, key=counts.get, reverse=True) for slot in slots)


def test_partial_utf8_sequences_decode_to_raw_bytes(spark, ranks):
    ids = lit([ranks[b"\xf0"], -1, len(ranks), ranks[b"\x00"]])
    assert (
        spark.range(1).select(ByteBpe(ranks).decode(ids).alias("bytes")).first().bytes
        == b"\xf0\x00"
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})


def test_empty_input_returns_no_rows(spark):
    assert (
        ByteBpe({bytes([byte]): byte for byte in range(256)})
        .encode(make_documents_df(spark, []))
        .collect()
        == []
    )
