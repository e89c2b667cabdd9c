"""Find the optimal subword segmentation of a word in one pass of an Aho-Corasick automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping
from functools import lru_cache
from math import inf


class PieceLattice:
    """Viterbi search over all vocabulary pieces that occur in a word.

    After each character, the automaton's output links list the pieces ending at that position, and
    each one relaxes the position's best score. `may_follow(previous, piece)` can reject a
    transition. An out-of-vocabulary character becomes its own piece, scored as `unknown_score`.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        unknown_score: float,
        may_follow: Callable[[str, str], bool] = lambda previous, piece: True,
    ) -> None:
        self._scores = scores
        self._unknown_score = unknown_score
        self._may_follow = may_follow
        self._children: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in scores}
        self._fallbacks = [0] * len(self._children)
        # Per state, a linked list of (piece, length, score, next output), longest piece first.
        self._outputs: list[tuple | None] = [None] * len(self._children)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            link, piece = self._outputs[self._fallbacks[state]], piece_by_state.get(
                state
            )
            self._outputs[state] = (
                (piece, len(piece), scores[piece], link) if piece else link
            )
            for character, child in self._children[state].items():
                if state:
                    self._fallbacks[child] = self._advance(
                        self._fallbacks[state], character
                    )
                queue.append(child)

    @classmethod
    def for_unigram(cls, scores: Mapping[str, float]) -> PieceLattice:
        """Build a unigram lattice that maximises the sum of the log probabilities in `scores`."""
        return cls(scores, min(scores.values()) - 10)

    @classmethod
    def for_merges(cls, priorities: Mapping[str, float]) -> PieceLattice:
        """Build a BPE lattice from merge priorities, which cannot be summed as path scores.

        A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
        encoding of its own concatenation (Berglund and van der Merwe, 2023). Allowing only those
        transitions leaves exactly one path to each position.
        """

        @lru_cache(maxsize=1 << 18)
        def may_follow(previous: str, piece: str) -> bool:
            pair = [previous, piece] if previous else [piece]
            return _apply_bpe_merges(previous + piece, priorities) == pair

        return cls(dict.fromkeys(priorities, 0.0), -1.0, may_follow)

    def segment(self, word: str) -> list[str]:
        best_scores, last_pieces, state = [0.0], [""], 0
        children = self._children
        outputs = self._outputs
        may_follow = self._may_follow
        for character in word:
            state = children[state].get(character) or self._advance(state, character)
            best_score = (
                -inf
                if character in self._scores
                else best_scores[-1] + self._unknown_score
            )
            best_piece, link = character, outputs[state]
            while link:
                piece, length, score, link = link
                if best_scores[-length] + score > best_score and may_follow(
                    last_pieces[-length], piece
                ):
                    best_score = best_scores[-length] + score
                    best_piece = piece
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _insert(self, piece: str) -> int:
        state = 0
        for character in piece:
            state = self._children[state].setdefault(character, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

    def _advance(self, state: int, character: str) -> int:
        while state and character not in self._children[state]:
            state = self._fallbacks[state]
        return self._children[state].get(character, 0)


def _apply_bpe_merges(text: str, priorities: Mapping[str, float]) -> list[str]:
    """Merge the highest-priority adjacent pair, leftmost on ties, until no merge applies."""
    parts = list(text)
    while len(parts) > 1:
        pair_priorities = [
            priorities.get(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]
        if (max_priority := max(pair_priorities)) == -inf:
            break
        index = pair_priorities.index(max_priority)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
