"""Encode text to token ids using a ``tokenizers`` file, with an LRU cache of encoded words."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenderlake.llm.batches import to_list_array
from tenderlake.llm.plain_words import PlainWordEncoder

REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256


class WordEncoder:
    """Encodes texts to token ids of ``id_type``, without adding special tokens.

    A tokenizer that drops whitespace encodes words independently, so each word only needs to be encoded once.
    For any other tokenizer, pass ``drops_white_space=False`` to encode whole texts.
    """

    def __init__(self, tokenizer_file: Path | str, *, drops_white_space: bool) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = drops_white_space
        self._plain = PlainWordEncoder(self._tokenizer)
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            ids = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )
            return pa.array(
                [np.array(text_ids, self.id_type) for text_ids in ids],
                self._word_ids.type,
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        return _concat_lists(
            self._by_parts(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _by_parts(self, words: pa.Array) -> pa.ListArray:
        """Encode words part by part, so that variants of a word share cache entries."""
        columns = self._plain.cut(words)
        parts = pa.concat_arrays(columns).dictionary_encode()
        indices_by_word = (
            parts.indices.to_numpy().reshape(len(columns), len(words)).T.ravel()
        )
        return _concat_lists(
            self._recall(parts.dictionary).take(indices_by_word),
            np.arange(len(words) + 1) * len(columns),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the ids of distinct words, moving them to the front of the LRU cache and evicting any overflow."""
        # Arrow builds its hash table from the second array, so pass the larger cache first.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        used = np.flatnonzero(match_indices >= 0)
        unused = np.flatnonzero(match_indices < 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[used]] = used
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        all_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.filter(is_miss))]
        )

        ids = all_ids.take(np.concatenate([cache_indices, unused]))
        words = pa.concat_arrays([words, self._words.take(unused)])
        n_cached = (
            len(words)
            * REMEMBERED_BYTES
            // max(words.nbytes + ids.nbytes, REMEMBERED_BYTES)
        )
        self._words, self._word_ids = words[:n_cached], ids[:n_cached]
        return ids[: len(cache_indices)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = self._plain.can_encode(words)
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        encoded = [self._word_ids[:0]]
        for indices, encode in (
            (plain_indices, self._plain.encode),
            (fallback_indices, self._encode_in_full),
        ):
            subset = words.take(indices)
            for start in range(0, len(subset), _WORDS_PER_CALL):
                ids, lengths = encode(
                    subset[start : start + _WORDS_PER_CALL]
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                encoded.append(to_list_array(ids.astype(self.id_type), lengths))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_indices, fallback_indices]), kind="stable")
        )

    def _encode_in_full(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(tokens.ids), np.bincount(
            np.array(tokens.word_ids, np.int64), minlength=len(words)
        )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
