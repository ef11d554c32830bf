"""Render conversations for fine-tuning and build their token-level loss masks.

Each conversation is rendered in full and tokenized once, recording the character offsets of every token. The
assistant's message spans are then intersected with the token offsets by binary search.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.batches import split_batches
from tenderlake.llm.byte_bpe import WORD_PATTERN
from tenderlake.llm.vocabularies import broadcast_tokenizer
from tenderlake.operators.joins import join_null_safe
from tenderlake.storage.scratch import materialize

_TOKEN_COLUMNS = "ids array<int>, loss_mask array<boolean>, token_starts array<int>, token_ends array<int>"


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``<turn>role<text>text</turn>`` followed by a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker, so
    content cannot open or close a turn. With ``train_on_end`` the loss also covers a trained turn's closing marker.
    """

    open_turn: str = "<turn>"
    open_text: str = "<text>"
    close_turn: str = "</turn>"
    trained_role: str = "assistant"
    train_on_end: bool = False

    @property
    def markers(self) -> list[str]:
        return [self.open_turn, self.open_text, self.close_turn]

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the character spans to train on, in ascending order."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.open_turn}{self.escape(role)}{self.open_text}"
            body = self.escape(text)
            if role == self.trained_role:
                start = offset + len(header)
                spans.append(
                    (
                        start,
                        start + len(body) + self.train_on_end * len(self.close_turn),
                    )
                )
            parts.append(f"{header}{body}{self.close_turn}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse the text produced by ``render`` back into turns."""
        raw_turns = rendered.split(f"{self.close_turn}\n")[:-1]
        return [
            Turn(
                *map(
                    self.unescape,
                    turn.removeprefix(self.open_turn).split(self.open_text),
                )
            )
            for turn in raw_turns
        ]


class OffsetEncoder:
    """Byte-level BPE encoder that also returns each token's character offsets, including partly covered characters."""

    def __init__(self, ranks: Mapping[bytes, int], markers: Sequence[str]) -> None:
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(markers, max(ranks.values()) + 1)
        }
        # A run of a million spaces would overflow the regex engine's stack, so split long runs into several words.
        pattern = WORD_PATTERN.replace(r"\s+(?!\S)", r"\s{1,100000}(?!\S)")
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=pattern,
            mergeable_ranks=dict(ranks),
            special_tokens=special_tokens,
        )
        self._chars_begun, self._chars_touched = np.zeros(
            (2, self.encoding.n_vocab), np.int32
        )
        for token_id in (*ranks.values(), *special_tokens.values()):
            is_char_start = [
                byte & 0xC0 != 0x80
                for byte in self.encoding.decode_single_token_bytes(token_id)
            ]
            self._chars_begun[token_id], self._chars_touched[token_id] = sum(
                is_char_start
            ), 1 + sum(is_char_start[1:])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and their start and end character offsets."""
        ids = self.encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        ).astype(np.int32)
        ends = np.cumsum(self._chars_begun[ids], dtype=np.int32)
        return ids, ends - self._chars_touched[ids], ends


def overlap_mask(
    token_starts: np.ndarray, token_ends: np.ndarray, spans: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span. Token offsets must be in ascending order."""
    mask = np.zeros(len(token_starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                np.searchsorted(token_ends, start, side="right") : np.searchsorted(
                    token_starts, end
                )
            ] = True
    return mask


def group_conversations(turns: DataFrame, *, part_chars: int = 500_000) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows into ``conv_id``, ``part``, ``is_whole`` and a sorted ``turns`` array.

    Conversations longer than ``part_chars`` are split at turn boundaries into numbered parts of about that size, to
    be processed by separate tasks. Null roles and texts become empty strings, and duplicates are kept. Ties on turn
    number are broken by role and text, and null turn numbers sort last. Null ``conv_id`` rows form one conversation.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    cleaned = turns.select("conv_id", "turn", *alias_columns(role=role, text=text))
    marker_overhead = 32
    n_parts = ceil(
        F.sum(length("text") + length("role") + marker_overhead) / part_chars
    )
    first_turn = F.min("turn").cast("double")
    last_turn = F.max("turn").cast("double")
    sizes = cleaned.groupBy("conv_id").agg(
        *alias_columns(
            n_parts=n_parts, first_turn=first_turn, span=last_turn - first_turn + 1
        )
    )
    with_sizes = join_null_safe(
        cleaned, materialize(sizes.filter(col("n_parts") > 1)), ["conv_id"], "left"
    )

    part_by_turn = floor(
        (col("turn") - col("first_turn")) / col("span") * col("n_parts")
    )
    part = coalesce(part_by_turn, "n_parts", lit(0))
    grouped = with_sizes.groupBy(
        "conv_id", *alias_columns(part=part, is_whole=isnull("n_parts"))
    )
    return grouped.agg(
        sort_array(collect_list(struct(isnull("turn"), "turn", "role", "text"))).alias(
            "turns"
        )
    )


def format_conversations(
    conversations: DataFrame,
    ranks: Mapping[bytes, int],
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render and tokenize ``group_conversations`` output into ``conv_id``, ``part``, ``text`` and token columns.

    ``ids``, ``loss_mask``, ``token_starts`` and ``token_ends`` have one element per token. The markers are added to
    the byte-level vocabulary ``ranks`` as special tokens, so no token crosses a turn boundary and concatenating a
    conversation's parts gives the same result as encoding it unsplit. Empty texts add no tokens to the loss mask,
    and an empty input returns an empty DataFrame.
    """
    encoder_broadcast = broadcast_tokenizer(
        conversations.sparkSession, OffsetEncoder(ranks, template.markers)
    )

    def format_conversation(roles: list[str], texts: list[str]) -> tuple:
        text, spans = template.render(map(Turn, roles, texts))
        ids, starts, ends = encoder_broadcast.value.encode(text)
        return text, ids, overlap_mask(starts, ends, spans), starts, ends

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            formatted = zip(
                *map(
                    format_conversation,
                    batch["role"].to_pylist(),
                    batch["text"].to_pylist(),
                )
            )
            column_names = [
                "conv_id",
                "part",
                "text",
                "ids",
                "loss_mask",
                "token_starts",
                "token_ends",
            ]
            yield pa.record_batch(
                [batch["conv_id"], batch["part"], *map(pa.array, formatted)],
                column_names,
            )

    input_df = conversations.select(
        col("conv_id").cast("long"), "part", "turns.role", "turns.text"
    )
    return input_df.mapInArrow(
        format_batches, f"conv_id long, part long, text string, {_TOKEN_COLUMNS}"
    )


def extract_loss_text(
    text: str, loss_mask: np.ndarray, token_starts: np.ndarray, token_ends: np.ndarray
) -> str:
    """Return the still-escaped text selected by the loss mask, to inspect what the model will be trained on."""
    boundaries = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
    return "".join(
        text[token_starts[start] : token_ends[end - 1]]
        for start, end in boundaries.reshape(-1, 2)
    )
