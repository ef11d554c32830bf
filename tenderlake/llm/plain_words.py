"""Fast path for plain alphabetic words, which only need the BPE merge step of a lowercasing tokenizer.

A tokenizer spends most of its time on normalisation, pre-tokenization and offset tracking. For letters surrounded by
optional punctuation the result is predictable, so these words are split and lowercased with vectorized Arrow kernels.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# Excludes the apostrophe, which may start a contraction.
_PUNCTUATION = r'[.,;:!?"()\[\]*-]'
# Latin, Greek and Cyrillic letters never compose with adjacent letters under NFC.
_END_OF_CYRILLIC = 0x530
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"


class PlainWordEncoder:
    """Detects, splits and encodes plain words. The fast path is disabled for unsupported tokenizer configurations."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        letters = [chr(code) for code in range(_END_OF_CYRILLIC) if chr(code).isalpha()]
        normalize = _build_normalizer().normalize_str
        lowered = pc.utf8_lower(letters).to_pylist()
        lowercase_map = {
            letter: lower
            for letter, lower in zip(letters, lowered)
            if normalize(letter) == lower
        }
        letter_pattern = f"[{''.join(lowercase_map)}]"
        self._word = f"^(?P<before>{_PUNCTUATION}*)(?P<letters>{letter_pattern}+)(?P<after>{_PUNCTUATION}*)$"
        self._lower_case = f"^[{''.join(lowercase_map.values())}]+$"

        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True
        added_tokens = [
            normalize(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._applies = (
            _has_clip_preprocessing(tokenizer)
            and getattr(tokenizer.model, "end_of_word_suffix", None) == _WORD_END
            and not tokenizer.model.continuing_subword_prefix
            and not tokenizer.model.ignore_merges
            and all(
                byte + _WORD_END in vocabulary
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(
                re.fullmatch(f"(?:{_PUNCTUATION}|{letter_pattern})*", token)
                for token in added_tokens
            )
        )

    def cut(self, words: pa.Array) -> list[pa.Array]:
        """Split words into columns of parts whose token ids concatenate to those of the original word."""
        if not self._applies:
            return [words]
        prefix, letters, suffix = pc.extract_regex(words, self._word).flatten()
        return [
            prefix.fill_null(""),
            pc.coalesce(pc.utf8_lower(letters), words),
            suffix.fill_null(""),
        ]

    def can_encode(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the fast path: those with only plain lowercase letters."""
        return (
            pc.match_substring_regex(words, self._lower_case).to_numpy(
                zero_copy_only=False
            )
            & self._applies
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode eligible words, returning the flattened token ids and the token count per word."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        bpe_tokenizer.pre_tokenizer = _build_byte_pre_tokenizer()
        (encoding,) = bpe_tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _has_clip_preprocessing(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer uses the CLIP normalizer and pre-tokenizer."""
    split = pre_tokenizers.Split(Regex(_SPLIT_PATTERN), "removed", invert=True)
    expected = _serialize_preprocessing(
        _build_normalizer(),
        pre_tokenizers.Sequence([split, _build_byte_pre_tokenizer()]),
    )
    return (
        _serialize_preprocessing(tokenizer.normalizer, tokenizer.pre_tokenizer)
        == expected
    )


def _serialize_preprocessing(
    normalizer: normalizers.Normalizer | None,
    pre_tokenizer: pre_tokenizers.PreTokenizer | None,
) -> str:
    tokenizer = Tokenizer(models.BPE())
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizer, pre_tokenizer
    return tokenizer.to_str()


def _build_normalizer() -> normalizers.Normalizer:
    return normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )


def _build_byte_pre_tokenizer() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
