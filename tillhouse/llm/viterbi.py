"""Subword segmentation with a streaming Viterbi decoder.

No piece is longer than the window, so only paths that end inside the window can still be extended.
Once their backpointers converge on one boundary, the pieces before it are final and can be emitted.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, pairwise
from math import inf

# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

CACHED_TRANSITIONS = 2**18

# Scores a piece given the previous piece (the empty string at the start). Never positive.
Transition = Callable[[str, str], float]


def unigram_transition(scores: Mapping[str, float]) -> Transition:
    """Build a transition function that scores a path by summing its pieces' log probabilities."""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def merge_transition(scores: Mapping[str, float]) -> Transition:
    """Build a transition function whose best path is the byte-pair encoding (BPE).

    BPE scores are merge priorities, so summing them would produce token sequences the model was
    not trained on. However, a sequence is the BPE of its text if and only if every adjacent pair
    is the BPE of its own concatenation. Such transitions score 0, and all others score ``-inf``.
    """

    @lru_cache(CACHED_TRANSITIONS)
    def transition(previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            priorities = [
                scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return 0.0 if symbols == ([previous, piece] if previous else [piece]) else -inf

    return transition


class StreamingViterbi:
    """Finds the highest-scoring segmentation of a text. Any single character is a valid piece."""

    def __init__(self, scores: Mapping[str, float], transition: Transition):
        self._transition = transition
        self._window = max(map(len, scores))
        # Map each piece prefix to its suffixes that are valid pieces, longest first.
        self._endings = {
            prefix: [
                *filter(scores.__contains__, (prefix[n:] for n in range(end - 1))),
                prefix[-1],
            ]
            for piece in scores
            for end, prefix in enumerate(accumulate(piece), 1)
        }

    def segment(self, text: str) -> Iterator[str]:
        """Yield pieces in order as they become final. Ties go to the longer last piece."""
        suffixes = self._endings
        transition = self._transition
        window = self._window
        # Last piece and score of the best path to each boundary since the last emitted piece.
        last_pieces, path_scores = [""], [0.0]
        prefix, next_check = "", window
        for end, character in enumerate(text, 1):
            prefix += character
            while prefix and prefix not in suffixes:
                prefix = prefix[1:]
            best_piece, best_score = character, -inf
            for piece in suffixes[prefix] if prefix else character:
                start = -len(piece)
                if path_scores[start] > best_score:
                    score = path_scores[start] + transition(last_pieces[start], piece)
                    if score > best_score:
                        best_piece, best_score = piece, score
            last_pieces.append(best_piece)
            path_scores.append(best_score)
            if end >= next_check:
                boundary = _find_convergence_point(last_pieces, window)
                yield from _backtrack_path(last_pieces, boundary)
                del last_pieces[:boundary], path_scores[:boundary]
                # Check less often while paths have not converged, to keep the runtime linear.
                next_check = end + len(last_pieces) // window
        yield from _backtrack_path(last_pieces, len(last_pieces) - 1)


def _find_convergence_point(last_pieces: list[str], window: int) -> int:
    """Return the latest boundary shared by the best paths to all boundaries in the window."""
    heads = set(range(len(last_pieces) - window, len(last_pieces)))
    for boundary in range(len(last_pieces) - 1, 0, -1):
        if boundary in heads:
            if len(heads) == 1:
                return boundary
            heads.remove(boundary)
            heads.add(boundary - len(last_pieces[boundary]))
    return 0


def _backtrack_path(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(last_pieces[boundary])
    return pieces[::-1]
