"""Byte-pair encoding (BPE) merges, implemented as a Spark ``aggregate`` over an array of token ids."""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.expressions import nested_literal, let, let_no_copy

_POSITION_BITS = 11
MAX_SHORT_WORD_LENGTH = 1 << _POSITION_BITS

# Returns the merge rank of a token pair, or null if the pair cannot be merged.
type PairRank = Callable[[Column, Column], Column]


class RankedMerges:
    """Repeatedly merges the adjacent token pair with the lowest merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._id_bits = max(ranks.values()).bit_length()
        self._rank_shift = self._id_bits + _POSITION_BITS
        # Spark map lookups are linear scans, so the literal is a hash table of small maps keyed by the left token.
        # The slot index and the left token together determine the right token.
        self._n_slots = 1 << self._id_bits
        self._left_shift = self._id_bits // 2
        slots: list[dict[int, int]] = [{} for _ in range(self._n_slots)]
        for token, rank in ranks.items():
            if len(parts := _get_merge_parts(token, ranks)) == 2:
                left, right = (ranks[part] for part in parts)
                slots[((left << self._left_shift) ^ right) % self._n_slots][left] = rank
        slots_literal = nested_literal(
            [slot or None for slot in slots], "array<map<string,bigint>>"
        )
        self._slots = slots_literal.cast("array<map<bigint,bigint>>")

    def apply(self, ids: Column) -> Column:
        """Apply all merges to a word's byte-level token ids."""

        def apply_with_slots(slots: Column) -> Column:
            def get_rank(left: Column, right: Column) -> Column:
                return self._slot(slots, left, right)[left]

            def merge_tokens(tokens: Column) -> Column:
                is_short = size(tokens) <= MAX_SHORT_WORD_LENGTH
                return when(is_short, self._one_by_one(tokens, slots)).otherwise(
                    self._rank_by_rank(tokens, get_rank)
                )

            return let_no_copy(ids.cast("array<bigint>"), merge_tokens).cast(
                "array<int>"
            )

        return let_no_copy(self._slots, apply_with_slots)

    def _slot(self, slots: Column, left: Column, right: Column) -> Column:
        """Return the hash table slot for a token pair. Bits above the token ids are ignored."""
        return slots[
            shiftleft(left, self._left_shift)
            .bitwiseXOR(right)
            .bitwiseAND(self._n_slots - 1)
        ]

    def _one_by_one(self, tokens: Column, slots: Column) -> Column:
        """Apply one merge per step to bit-packed token entries, recomputing only the two affected pair ranks.

        From high to low bits, an entry holds the rank of the merge with the next token, the token's position and
        its id. The minimum entry therefore identifies the next merge without a further search. Spark evaluates
        ``aggregate`` in interpreted mode, so each step operates directly on the packed bits and avoids recomputation.
        """
        id_mask = self._n_slots - 1
        position_mask = (MAX_SHORT_WORD_LENGTH - 1) << self._id_bits

        def pack_rank(rank: Column, position_and_id: Column) -> Column:
            return shiftleft(
                coalesce(rank, lit(self._n_slots)), self._rank_shift
            ).bitwiseOR(position_and_id)

        def build_entry(token: Column, position: Column) -> Column:
            rank = self._slot(slots, token, get(tokens, position + 1))[token]
            return pack_rank(
                rank, shiftleft(position.cast("long"), self._id_bits).bitwiseOR(token)
            )

        def merge(
            state: Column, min_entry: Column, merge_pos: Column, merged_id: Column
        ) -> Column:
            right_rank = self._slot(slots, merged_id, get(state, merge_pos + 2))[
                merged_id
            ]

            def update_entry(packed: Column, position: Column) -> Column:
                left_rank = self._slot(slots, packed, merged_id)[
                    packed.bitwiseAND(id_mask)
                ]
                return (
                    when(position > merge_pos, packed - self._n_slots)
                    .when(position < merge_pos - 1, packed)
                    .when(
                        position < merge_pos,
                        pack_rank(
                            left_rank, packed.bitwiseAND(position_mask | id_mask)
                        ),
                    )
                    .otherwise(
                        pack_rank(
                            right_rank,
                            min_entry.bitwiseAND(position_mask).bitwiseOR(merged_id),
                        )
                    )
                )

            return transform(array_remove(state, min_entry), update_entry)

        def step(state: Column, _: Column) -> Column:
            def merge_min_entry(min_entry: Column) -> Column:
                merge_pos = shiftright(
                    min_entry.bitwiseAND(position_mask), self._id_bits
                ).cast("int")
                rank = shiftright(min_entry, self._rank_shift)
                merged = let_no_copy(
                    merge_pos,
                    lambda pos: let_no_copy(
                        rank, partial(merge, state, min_entry, pos)
                    ),
                )
                return when(
                    min_entry < self._n_slots << self._rank_shift, merged
                ).otherwise(state)

            return let_no_copy(array_min(state), merge_min_entry)

        entries = transform(tokens, build_entry).cast("array<bigint>")
        return transform(
            aggregate(tokens, entries, step), lambda packed: packed.bitwiseAND(id_mask)
        )

    def _rank_by_rank(self, tokens: Column, get_rank: PairRank) -> Column:
        """Apply merges to a long word. Each step costs more, but only one is needed per distinct merge rank."""

        def step(state: Column, _: Column) -> Column:
            current = state["tokens"]
            ranks = transform(
                current, lambda token, index: get_rank(token, get(current, index + 1))
            )
            return when(state["done"], state).otherwise(
                let(ranks, lambda pair_ranks: self._merge_all_best(current, pair_ranks))
            )

        def run_step_batch(state: Column, _: Column) -> Column:
            return when(state["done"], state).otherwise(aggregate(steps, state, step))

        # F.aggregate cannot exit early and copies its state at every step, so group the steps into skippable batches.
        steps = sequence(lit(0), sqrt(size(tokens)).cast("int"))
        return aggregate(steps, _merge_state(tokens, done=False), run_step_batch)[
            "tokens"
        ]

    def _merge_all_best(self, tokens: Column, ranks: Column) -> Column:
        """Merge all pairs with the lowest rank, preferring the left pair when two overlap."""

        def merge_min_rank(min_rank: Column) -> Column:
            def merge(mask: Column) -> Column:
                def is_merge_start(index: Column) -> Column:
                    return substring(mask, index + 2, 1) == lit(b"M")

                def replace_token(token: Column, index: Column) -> Column:
                    return when(is_merge_start(index), min_rank).otherwise(token)

                return F.filter(
                    transform(tokens, replace_token),
                    lambda _, index: ~is_merge_start(index - 1),
                )

            matches = array_join(
                transform(
                    ranks, lambda rank: when(rank == min_rank, "M").otherwise(".")
                ),
                "",
            )
            mask = concat(lit("."), replace(matches, lit("MM"), lit("M."))).cast(
                "binary"
            )
            return when(min_rank.isNull(), _merge_state(tokens, done=True)).otherwise(
                _merge_state(let(mask, merge), done=False)
            )

        return let(array_min(ranks), merge_min_rank)


def _get_merge_parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply lower-rank merges to a token's bytes. In any word, only the resulting parts can merge into the token."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, token_rank), pos)
            for pos, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _merge_state(tokens: Column, *, done: bool) -> Column:
    return struct(*alias_columns(tokens=tokens, done=lit(done)))
