"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is a valid BPE encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A
nondeterministic transducer can therefore end a token wherever it is compatible with the previous one.
The deterministic transducer tracks all such hypotheses at once and emits a token as soon as they all
start with it. The bytes a state buffers are its lookahead, which is bounded by the vocabulary
regardless of input length.
"""

from collections.abc import Mapping
from math import inf

# A segmentation of the buffered bytes: completed tokens followed by the prefix of the current token.
Hypothesis = tuple[bytes, ...]
Transition = tuple[int, tuple[int, ...]]


class MergeTransducer:
    """Rank-based BPE encoder: the adjacent pair that forms the lowest-ranked token merges first.

    Transitions are computed lazily and cached. The cache is reset when it would exceed `max_transitions`.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 300_000
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_moves = max_transitions
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a non-empty piece as token ids. A piece found in the vocabulary skips merging."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], 0
        for byte in piece:
            state, emitted = self._moves.get(state << 8 | byte) or self._add_move(
                state, byte
            )
            ids += emitted
        ids += self._endings.get(state) or self._add_ending(state)
        return ids

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(sum(map(len, hypotheses[0])) for hypotheses in self._guesses)

    def _forget(self) -> None:
        self._guesses: list[tuple[Hypothesis, ...]] = [((b"",),)]
        self._states = {self._guesses[0]: 0}
        self._moves: dict[int, Transition] = {}
        self._endings: dict[int, tuple[int, ...]] = {}
        self._fitting: dict[Hypothesis, bool] = {}

    def _add_move(self, state: int, byte: int) -> Transition:
        hypotheses, emitted, symbol = [], [], bytes([byte])
        for hypothesis in self._guesses[state]:
            if (extended := hypothesis[-1] + symbol) in self._prefixes:
                hypotheses.append((*hypothesis[:-1], extended))
            if self._may_close(hypothesis):
                hypotheses.append((*hypothesis, symbol))
        while all(
            len(hypothesis) > 1 and hypothesis[0] == hypotheses[0][0]
            for hypothesis in hypotheses
        ):
            emitted.append(self._ranks[hypotheses[0][0]])
            hypotheses = [hypothesis[1:] for hypothesis in hypotheses]

        if len(self._moves) >= self._max_moves:
            self._forget()
            return self._state_of(tuple(hypotheses)), tuple(emitted)
        transition = self._moves[state << 8 | byte] = self._state_of(
            tuple(hypotheses)
        ), tuple(emitted)
        return transition

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        if hypotheses not in self._states:
            self._states[hypotheses] = len(self._guesses)
            self._guesses.append(hypotheses)
        return self._states[hypotheses]

    def _add_ending(self, state: int) -> tuple[int, ...]:
        (tokens,) = filter(self._may_close, self._guesses[state])
        self._endings[state] = tuple(self._ranks[token] for token in tokens)
        return self._endings[state]

    def _may_close(self, hypothesis: Hypothesis) -> bool:
        if hypothesis[-1] not in self._ranks:
            return False
        last_tokens = hypothesis[-2:]
        if last_tokens not in self._fitting:
            self._fitting[last_tokens] = (
                self._merged(b"".join(last_tokens)) == last_tokens
            )
        return self._fitting[last_tokens]

    def _merged(self, content: bytes) -> Hypothesis:
        """Apply BPE merges to the bytes of one or two tokens."""
        parts = [content[i : i + 1] for i in range(len(content))]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return tuple(parts)
