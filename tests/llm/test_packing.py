"""Tests for Hilbert ordering, range partitioning and sequence packing, with ids checked against the reference tokenizer."""

import random
from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tenderlake.llm import word_encoder
from tenderlake.llm.hilbert import hilbert_keys
from tenderlake.llm.packing import pack_documents, build_training_sequences
from tenderlake.llm.ranges import KeyRanges
from tenderlake.llm.vocabularies import tokenizer_file
from tenderlake.llm.word_encoder import WordEncoder
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, make_sentence


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file("word_bpe_49k.json"), drops_white_space=True)


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("n_axes", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_range_partitions_preserve_key_order(spark):
    df = spark.range(20_000).selectExpr(
        "id % 3 AS hot", "id + 4611686018427387904 AS id"
    )
    ranges = KeyRanges.of(df, ["hot", "id"], 500)
    indices = [row[2] for row in sorted(df.select("*", ranges.index()).collect())]
    assert indices == sorted(indices)
    assert (
        len(set(indices)) == pytest.approx(500, rel=0.2)
        and max(Counter(indices).values()) < 400
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 2_000)
    rng = random.Random(0)
    encoder = WordEncoder(tokenizer_file(name), drops_white_space=by_word)
    for _ in range(4):
        texts = [
            make_sentence(rng, 200),
            *EDGE_CASE_TEXTS,
            "ΟΔΟΣ ́x\x1c\x85y  A<|startoftext|>b",
        ]
        assert encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == encode_with_reference_tokenizer(name, texts)


def test_plain_word_variants_share_cache_entry_and_skip_normalisation():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"), drops_white_space=True)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    texts = ["licitación Licitación, (LICITACIÓN) licitación.", "Закупка закупка, it's"]
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer("word_bpe_49k.json", texts)
    fallback_words = {
        word
        for call in encoder._tokenizer.encode.call_args_list
        for word in call.args[0]
    }
    assert fallback_words == {"", ",", ".", "(", ")", "it's"}
    assert sorted(encoder._words.to_pylist()) == sorted(
        [*fallback_words, "licitación", "закупка"]
    )


def test_encoding_matches_reference_for_arbitrary_characters(encoder):
    # Synthetic inputs: every code point below U+2200 next to letters, plus random mixes of special-cased symbols.
    texts = [
        f"{char} A{char} ({char}b. a{char}{char}c," for char in map(chr, range(0x2200))
    ]
    symbols = [
        *"aAsStéÉßẞİıΣςǅЖй\u0301\u0374\u037e1²'.,;:!?\"()[]*-<|> \n",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ]
    rng = random.Random(3)
    texts += ["".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(20_000)]
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer("word_bpe_49k.json", texts)
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFD()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens(["ción,"]),
    ],
)
def test_custom_tokenizer_falls_back_to_whole_word_encoding(tmp_path, change):
    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    text = "Una Licitación, (pública)."
    change(tokenizer)
    tokenizer.save(str(tmp_path / "changed.json"))
    encoder = WordEncoder(tmp_path / "changed.json", drops_white_space=True)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_packs_every_document_exactly_once(spark, encoder):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(rng, 20_000),
        *["a copy"] * 100,
        *(make_sentence(rng, n) for n in range(80)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = pack_documents(
        make_documents_df(spark, rows, "range", "ids"),
        encoder,
        separator_id=1,
        sequence_length=64,
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    position, reassembled_docs = 0, []
    for segment in segments:
        assert segment.sequence_id * 64 + segment.offset == position
        assert 0 < len(segment.ids) == segment.length <= 64 - segment.offset
        reassembled_docs += (
            [] if segment.start else [(segment.doc_id, segment.doc_tokens, [])]
        )
        assert segment.start == len(reassembled_docs[-1][2])
        reassembled_docs[-1][2].extend(segment.ids)
        position += segment.length
    expected_ids = encode_with_reference_tokenizer(
        "word_bpe_49k.json", [text for _, text in rows]
    )
    expected_docs = [
        (doc_id, len(ids) + 1, ids + [1])
        for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    assert sorted(reassembled_docs, key=str) == sorted(expected_docs, key=str)
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )

    sequences = sorted(
        build_training_sequences(packed_df, padding_id=-1, sequence_length=64).collect()
    )
    stream = [token for segment in segments for token in segment.ids]
    assert [token for sequence in sequences for token in sequence.ids] == stream + [
        -1
    ] * (-position % 64)


def test_hilbert_order_groups_documents_by_topic(spark, encoder):
    rng = random.Random(2)
    vocabulary = sorted(
        Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json"))).get_vocab()
    )
    whole_words = [
        token.removesuffix("</w>")
        for token in vocabulary
        if token.endswith("</w>") and token.isascii()
    ]
    topics = [rng.sample(whole_words, 60) for _ in range(5)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 5], k=150)))
        for doc_id in range(200)
    ]
    first_segments_df = pack_documents(
        make_documents_df(spark, rows), encoder, separator_id=1
    ).filter("start = 0")
    topic_order = [
        segment.doc_id % 5
        for segment in first_segments_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(topic_order) == 0) > 0.8


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        pack_documents(make_documents_df(spark, []), encoder, separator_id=1).count()
        == 0
    )
