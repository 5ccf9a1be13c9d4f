"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair, re-encoded on its
own, yields the same two tokens (Berglund, Martens and van der Merwe, 2024). This defines a
nondeterministic transducer over possible token boundaries. A deterministic state is the set of
active hypotheses, each with its pending tokens. A transition emits the common prefix of all
hypotheses, so the lookahead needed to emit a token depends only on the vocabulary.
"""

from __future__ import annotations

import marshal
import math
from array import array
from collections.abc import Iterable, Mapping, Sequence
from os.path import commonprefix

import numpy as np

from sectorloom.llm.arrays import concat_ranges

# This byte never occurs in valid UTF-8, so it is safe as an end-of-piece sentinel.
END = 0xFF
_END_AS_TEXT = bytes([END]).decode(errors="surrogateescape")

MAX_STATES = 200_000

# With fewer pieces remaining than this, a scalar loop is faster than vectorised operations.
MIN_LOCKSTEP = 24

# The pending tokens, and the bytes of the partial token that follows them.
Hypothesis = tuple[tuple[int, ...], bytes]

# The piece read so far (None once it can no longer match an unreachable token), and the active
# hypotheses. The last hypothesis is the one in which a token has just ended.
State = tuple[bytes | None, tuple[Hypothesis, ...]]
_START_STATE: State = b"", (((), b""),)

# The latest marshal format version that always serialises equal values to identical bytes.
_PACKING = 2


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode with reference BPE: repeatedly merge the leftmost adjacent pair of lowest rank."""
    parts = [data[i : i + 1] for i in range(len(data))]
    pair_ranks = [ranks.get(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != math.inf:
        pos = pair_ranks.index(min_rank)
        parts[pos] += parts.pop(pos + 1)
        del pair_ranks[pos]
        if pos > 0:
            pair_ranks[pos - 1] = ranks.get(parts[pos - 1] + parts[pos], math.inf)
        if pos < len(pair_ranks):
            pair_ranks[pos] = ranks.get(parts[pos] + parts[pos + 1], math.inf)
    return [ranks[part] for part in parts]


def unreachable_tokens(ranks: Mapping[bytes, int]) -> set[bytes]:
    """Return tokens that merging never produces. These are only emitted for a whole-piece match."""
    return {
        token for token, rank in ranks.items() if merge_by_rank(token, ranks) != [rank]
    }


class Transducer:
    """Encodes pieces in linear time, compiling each transition on first use.

    Transitions are cached in a table indexed by a byte's high nibble, then its low nibble. The
    cache is reset once it exceeds ``max_states``, which costs time but does not affect results.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        unreachable: set[bytes],
        max_states: int = MAX_STATES,
    ):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._open = _proper_prefixes(ranks)
        self._unreachable = unreachable
        self._reachable = ranks.keys() - unreachable
        self._toward_unreachable = _proper_prefixes(unreachable) | unreachable
        self._max_states = max_states
        self._forget()

    @property
    def n_states(self) -> int:
        """The number of compiled states."""
        return len(self._states)

    def encode(self, pieces: Sequence[str]) -> np.ndarray:
        """Encode each piece independently and return the concatenated token ids."""
        if self.n_states > self._max_states:
            self._forget()
        symbols = _END_AS_TEXT.join([*pieces, ""]).encode(errors="surrogateescape")
        return self.emitted(np.frombuffer(symbols, np.uint8))

    def emitted(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token ids finalised after these symbols. The last piece may be incomplete."""
        edge_path = np.zeros(len(symbols), np.int32)
        positions = np.append(0, np.flatnonzero(symbols[:-1] == END) + 1)
        states = np.zeros(len(positions), np.int32)
        while len(positions) >= MIN_LOCKSTEP:
            symbol = symbols[positions]
            edge_path[positions] = edges = self._edges_for(states, symbol)
            is_active = (symbol != END) & (positions + 1 < len(symbols))
            positions = positions[is_active] + 1
            states = _take(self._targets, edges[is_active])
        for start, state in zip(positions.tolist(), states.tolist()):
            for pos, symbol in enumerate(symbols[start:].data, start):
                edge_path[pos] = edge = self._edge_for(state, symbol)
                state = self._targets[edge]
                if symbol == END:
                    break
        offsets = _take(self._output_bounds, edge_path)
        return _take(
            self._outputs,
            concat_ranges(offsets, _take(self._output_bounds, edge_path + 1) - offsets),
        )

    def _forget(self) -> None:
        # States are stored serialised, which uses a quarter of the memory of tuples.
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        # Row 0 and edge 0 are sentinels for "not compiled yet".
        self._rows, self._edges = array("i"), array("i", [0] * 16)
        self._targets, self._output_bounds = array("i", [0]), array("i", [0, 0])
        self._outputs = array("i")
        self._number(_START_STATE)

    def _number(self, state: State) -> int:
        serialised = marshal.dumps(state, _PACKING)
        state_id = self._numbers.setdefault(serialised, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialised)
            self._rows.extend([0] * 16)
        return state_id

    def _edges_for(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        rows = _take(self._rows, 16 * states + (symbols >> 4))
        edges = _take(self._edges, rows + (symbols & 15))
        if len(misses := np.flatnonzero(edges == 0)):
            keys, inverse = np.unique(
                256 * states[misses] + symbols[misses], return_inverse=True
            )
            compiled = [self._edge_for(*divmod(key, 256)) for key in keys.tolist()]
            edges[misses] = np.take(compiled, inverse)
        return edges

    def _edge_for(self, state: int, symbol: int) -> int:
        row_idx = 16 * state + (symbol >> 4)
        if not self._rows[row_idx]:
            self._rows[row_idx] = len(self._edges)
            self._edges.extend([0] * 16)
        edge_idx = self._rows[row_idx] + (symbol & 15)
        if not self._edges[edge_idx]:
            output, target = self._determinise(
                marshal.loads(self._states[state]), symbol
            )
            self._edges[edge_idx] = len(self._targets)
            self._targets.append(self._number(target))
            self._outputs.extend(output)
            self._output_bounds.append(len(self._outputs))
        return self._edges[edge_idx]

    def _determinise(self, state: State, symbol: int) -> tuple[tuple[int, ...], State]:
        piece, hypotheses = state
        if symbol == END:
            output = (
                (self._ranks[piece],)
                if piece in self._unreachable
                else hypotheses[-1][0]
            )
            return output, _START_STATE

        byte = bytes([symbol])
        extended = [(pending, partial + byte) for pending, partial in hypotheses]
        # Exactly one hypothesis can end a token here, so the last candidate needs no check.
        *candidates, fallback = [hyp for hyp in extended if hyp[1] in self._reachable]
        pending, token = next(filter(self._stays_apart, candidates), fallback)
        active = [hyp for hyp in extended if hyp[1] in self._open]
        active.append(((*pending, self._ranks[token]), b""))
        if piece is not None and piece + byte in self._toward_unreachable:
            return (), (piece + byte, tuple(active))
        if not active[0][0]:
            return (), (None, tuple(active))
        prefix = commonprefix([pending for pending, _ in active])
        return prefix, (
            None,
            tuple((pending[len(prefix) :], partial) for pending, partial in active),
        )

    def _stays_apart(self, hypothesis: Hypothesis) -> bool:
        pending, token = hypothesis
        if not pending:
            return True
        pair = [pending[-1], self._ranks[token]]
        return merge_by_rank(self._tokens[pending[-1]] + token, self._ranks) == pair


def _proper_prefixes(tokens: Iterable[bytes]) -> set[bytes]:
    return {token[:length] for token in tokens for length in range(1, len(token))}


def _take(table: array, indices: np.ndarray) -> np.ndarray:
    return np.frombuffer(table, np.intc).take(indices)
