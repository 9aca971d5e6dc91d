"""A BPE vocabulary compiled into a deterministic transducer that counts tokens.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). ``PieceAutomaton`` matches such
sequences, choosing piece boundaries nondeterministically. ``TokenCountTransducer`` determinizes it using the
weighted subset construction (Mohri, "Finite-State Transducers in Language and Speech Processing", 1997): a state
holds all active hypotheses, and a transition emits the token count they have in common.

Transitions are compiled lazily, because any one corpus visits only a small part of the full transition table.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Hashable, Mapping
from itertools import pairwise

import numpy as np

from sheetwright.llm.pair_merging import iter_merges

SPACE_PIECE = "▁"
END_OF_TEXT = 0
START_STATE = 0

# Lower symbols represent characters that never merge. The symbol is the token count: 1, or the UTF-8 byte length.
_FIRST_MERGEABLE_SYMBOL = 5
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)

_TABLE_SLOTS = 1 << 21
_TOKEN_COUNT_BITS = 16


class _IdMapping(dict):
    """Assigns a sequential ID to each new value. ``values_by_number`` is the reverse lookup."""

    def __init__(self) -> None:
        self.values_by_number: list = []

    def __missing__(self, value: Hashable) -> int:
        self.values_by_number.append(value)
        return self.setdefault(value, len(self))


class PieceAutomaton:
    """A nondeterministic automaton whose nodes are partial pieces: a prefix and a bitmask of candidate pieces.

    Piece IDs are assigned in sorted order, so pieces that share a prefix occupy a contiguous bit range.
    """

    def __init__(self, ranks: Mapping[str, int]):
        merges_by_piece = {
            piece: list(iter_merges(piece, ranks)) for piece in sorted(ranks)
        }
        self.pieces = [
            piece
            for piece, merges in merges_by_piece.items()
            if len(merges) == len(piece) - 1
        ]
        self._runs: dict[str, tuple[int, int]] = {}
        self._partners = defaultdict(list)
        self._last_parts = {}
        first_parts = defaultdict(list)
        for piece_id, piece in enumerate(self.pieces):
            merges = merges_by_piece[piece]
            if any(later[0] < earlier[0] for earlier, later in pairwise(merges)):
                raise ValueError(
                    f"The piece {piece!r} ranks before one of its own parts"
                )
            for size in range(len(piece) + 1):
                self._runs[piece[:size]] = (
                    self._runs.get(piece[:size], (piece_id,))[0],
                    piece_id + 1,
                )
                if piece[:size] in ranks and piece[size:] in ranks:
                    self._partners[piece[:size]].append((piece[size:], ranks[piece]))
            prefix_merges = [
                (piece[:stop], rank) for rank, start, _, stop in merges if start == 0
            ]
            suffix_merges = [
                (piece[start:], rank)
                for rank, start, _, stop in merges
                if stop == len(piece)
            ]
            for part, created_rank, merged_rank in _boundary_token_rank_ranges(
                piece[0], prefix_merges
            ):
                first_parts[part].append((piece_id, created_rank, merged_rank))
            self._last_parts[piece] = _boundary_token_rank_ranges(
                piece[-1], suffix_merges
            )
        self._first_parts = {
            part: np.array(occurrences) for part, occurrences in first_parts.items()
        }
        self._rivals: dict[str, np.ndarray] = {}

    def followers(self, previous_piece: str) -> int:
        """Return a bitmask of the pieces that can follow ``previous_piece``, or start a text if it is empty.

        As two adjacent pieces are built, each has a sequence of intermediate parts at their shared boundary. The
        pair is invalid if two such parts coexist and their merge ranks before the merges that would consume them.
        """
        allowed = np.ones(len(self.pieces), bool)
        for part, created_rank, merged_rank in self._last_parts.get(previous_piece, ()):
            piece_ids, min_ranks, max_ranks = self._rivals_of(part)
            allowed[
                piece_ids[
                    (min_ranks < merged_rank) & (created_rank <= max_ranks)
                ].astype(int)
            ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")

    def advance(self, prefix: str, candidates: int, character: str) -> tuple[int, bool]:
        """Consume one character. Return the bitmask of longer candidates and whether a piece can end here."""
        next_prefix = prefix + character
        if next_prefix not in self._runs:
            return 0, False
        start, stop = self._runs[next_prefix]
        candidates = candidates >> (start - self._runs[prefix][0]) & (
            (1 << (stop - start)) - 1
        )
        may_end = bool(candidates & 1) and self.pieces[start] == next_prefix
        return candidates - may_end, may_end

    def _rivals_of(self, part: str) -> np.ndarray:
        """Return the IDs of pieces whose first part can merge with ``part``, and the rank range for each merge."""
        if part not in self._rivals:
            conflicts = [np.empty((3, 0))]
            for right_part, rank in self._partners[part]:
                piece_ids, created_ranks, merged_ranks = self._first_parts.get(
                    right_part, np.empty((0, 3))
                ).T
                conflicts.append(
                    np.stack(
                        (piece_ids, np.maximum(created_ranks, rank), merged_ranks)
                    )[:, rank <= merged_ranks]
                )
            self._rivals[part] = np.hstack(conflicts)
        return self._rivals[part]


def _boundary_token_rank_ranges(
    character: str, merges: list[tuple[str, float]]
) -> list[tuple[str, float, float]]:
    """Return each intermediate part at one end of a piece, with the ranks of the merges that create and consume it."""
    steps = [(character, -math.inf), *merges, ("", math.inf)]
    return [
        (part, created_rank, merged_rank)
        for (part, created_rank), (_, merged_rank) in pairwise(steps)
    ]


class TokenCountTransducer:
    """Maps (state, symbol) to (next state, emitted token count). ``symbols`` maps code points to symbols.

    A state is a tuple of (node, pending token count) hypotheses. The last one starts a new piece at the next
    character, so it represents the encoding of the text if the input ends here.
    """

    def __init__(self, ranks: Mapping[str, int], max_transitions: int = 1_500_000):
        self._automaton = PieceAutomaton(ranks)
        self._max_transitions = max_transitions
        self._merging = sorted(
            {character for piece in ranks if len(piece) > 1 for character in piece}
        )
        self._n_symbols = _FIRST_MERGEABLE_SYMBOL + len(self._merging)

        self.symbols = np.digitize(
            np.arange(sys.maxunicode + 1), _UTF8_LENGTH_BOUNDARIES
        ).astype(np.int32)
        self.symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        self.symbols[list(map(ord, self._merging))] = np.arange(
            _FIRST_MERGEABLE_SYMBOL, self._n_symbols
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE_PIECE)]
        self._forget()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its state, vectorized across rows. Return the end states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states * self._n_symbols + symbols
            slots = keys & (_TABLE_SLOTS - 1)
            cached_keys, transitions = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if misses.size:
                transitions[misses] = [self._move(key) for key in keys[misses].tolist()]
                self._table[slots[misses]] = np.column_stack(
                    (keys[misses], transitions[misses])
                )
            states = transitions >> _TOKEN_COUNT_BITS
            token_counts += transitions & ((1 << _TOKEN_COUNT_BITS) - 1)
        return states, token_counts

    def limit_memory(self, state: int) -> int:
        """Clear the transition cache if it exceeds the size limit. Return the ID of ``state``, which may change."""
        hypotheses = [
            (self._nodes.values_by_number[node], n)
            for node, n in self._states.values_by_number[state]
        ]
        if len(self._moves) > self._max_transitions:
            self._forget()
        return self._states[
            tuple((self._nodes[node], n_pending) for node, n_pending in hypotheses)
        ]

    def _forget(self) -> None:
        self._nodes, self._states = _IdMapping(), _IdMapping()
        self._nodes_after: dict[str, int] = {}
        start = self._states[((self._node_after(""), 0),)]
        self._moves = {
            start * self._n_symbols + END_OF_TEXT: start << _TOKEN_COUNT_BITS
        }
        # Direct-mapped cache for vectorized NumPy lookups: (key, transition), indexed by the key's low bits.
        self._table = np.full((_TABLE_SLOTS, 2), -1, np.int64)

    def _move(self, key: int) -> int:
        """Return the next state and the emitted token count, packed into one integer."""
        if key not in self._moves:
            next_state, n_emitted = self._compile(*divmod(key, self._n_symbols))
            self._moves[key] = next_state << _TOKEN_COUNT_BITS | n_emitted
        return self._moves[key]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        hypotheses = self._states.values_by_number[state]
        if symbol < _FIRST_MERGEABLE_SYMBOL:
            _, n_pending = hypotheses[-1]
            return START_STATE, n_pending + symbol
        character = self._merging[symbol - _FIRST_MERGEABLE_SYMBOL]
        continued, completed = [], []
        for node, n_pending in hypotheses:
            prefix, candidates = self._nodes.values_by_number[node]
            candidates, may_end = self._automaton.advance(prefix, candidates, character)
            if candidates:
                continued.append(
                    (self._nodes[prefix + character, candidates], n_pending)
                )
            if may_end:
                completed.append((self._node_after(prefix + character), n_pending + 1))
        hypotheses = continued + completed
        n_emitted = min([n_pending for _, n_pending in hypotheses])
        return (
            self._states[
                tuple([(node, n_pending - n_emitted) for node, n_pending in hypotheses])
            ],
            n_emitted,
        )

    def _node_after(self, piece: str) -> int:
        if piece not in self._nodes_after:
            self._nodes_after[piece] = self._nodes["", self._automaton.followers(piece)]
        return self._nodes_after[piece]
