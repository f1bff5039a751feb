"""Streaming Viterbi segmentation of characters into vocabulary pieces.

Every position has one backpointer: the last piece of the best path that ends there. A future piece can only start
within the maximum piece length of the current position, so only paths ending in that window survive. Once all
surviving paths converge on one boundary, the pieces before it are final and are emitted and dropped from memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import batched, pairwise
from math import inf

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**18

# The last piece of the best path to a position, and the score of that path.
Step = tuple[str, float]


class StreamingViterbi(ABC):
    """Base Viterbi search; subclasses define the best path. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        self.window = max(map(len, scores))
        self._prefixes = {
            piece[:length] for piece in scores for length in range(2, len(piece) + 1)
        }

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally, checking for path convergence once per window."""
        prefixes = self._prefixes
        best_step = self._best_step
        steps: list[Step] = [("", 0.0)]
        active_prefixes: list[str] = []
        for window in batched(characters, self.window):
            if active_prefixes:
                boundary = _find_convergence_point(steps, active_prefixes)
                yield from _backtrack(steps, boundary)
                del steps[:boundary]
            for character in window:
                active_prefixes = [
                    extended
                    for prefix in active_prefixes
                    if (extended := prefix + character) in prefixes
                ]
                active_prefixes.append(character)
                steps.append(best_step(steps, active_prefixes))
        yield from _backtrack(steps, len(steps) - 1)

    @abstractmethod
    def _best_step(self, steps: list[Step], active_prefixes: list[str]) -> Step:
        """Return the next position's backpointer, given the piece prefixes that end there, longest first."""


class UnigramViterbi(StreamingViterbi):
    """Selects the path with the highest sum of log probabilities, breaking ties by the longest last piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

    def _best_step(self, steps: list[Step], active_prefixes: list[str]) -> Step:
        best = ("", -inf)
        for piece in active_prefixes:
            score = steps[-len(piece)][1] + self.scores.get(
                piece, self._unknown_score if len(piece) == 1 else -inf
            )
            if score > best[1]:
                best = (piece, score)
        return best


class MergeViterbi(StreamingViterbi):
    """Selects the path that byte-pair encoding (BPE) produces.

    BPE scores are merge priorities and cannot be summed. However, a path is the BPE segmentation if and only if
    every adjacent pair of pieces is the BPE segmentation of its own text. With all other transitions disallowed,
    exactly one path reaches each position.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def _best_step(self, steps: list[Step], active_prefixes: list[str]) -> Step:
        for piece in active_prefixes[:-1]:
            if piece in self.scores and self._may_follow(steps[-len(piece)][0], piece):
                return piece, 0.0
        return active_prefixes[-1], 0.0

    def _survive_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self.scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _find_convergence_point(steps: list[Step], active_prefixes: list[str]) -> int:
    """Return the latest position shared by all surviving paths."""
    current_position = len(steps) - 1
    heads = {
        current_position,
        *(current_position - len(prefix) for prefix in active_prefixes),
    }
    while len(heads) > 1:
        heads.remove(latest := max(heads))
        heads.add(latest - len(steps[latest][0]))
    return heads.pop()


def _backtrack(steps: list[Step], position: int) -> list[str]:
    pieces = []
    while position:
        pieces.append(piece := steps[position][0])
        position -= len(piece)
    pieces.reverse()
    return pieces
