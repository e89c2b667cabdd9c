"""Weighted finite-state transducers: composition and best-path search over a symbol sequence.

Each arc consumes one symbol and emits one. Weights multiply along a path, and the best path is the
one with the highest weight (the max-times semiring).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer defined by its transition and final-weight functions.

    `arcs` returns the transitions for a state and input symbol; `final` is 0 for non-final states.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def arcs(state: tuple, symbol: str) -> Iterable[Arc]:
            for intermediate, left_weight, left_state in self.arcs(state[0], symbol):
                for output, right_weight, right_state in other.arcs(
                    state[1], intermediate
                ):
                    yield output, left_weight * right_weight, (left_state, right_state)

        def final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)

    def compile(self, alphabet: Sequence[str]) -> CompiledTransducer:
        """Build the transition table for all states reachable over `alphabet`."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            row = {symbol: [] for symbol in alphabet}
            for symbol, arcs in row.items():
                for output, weight, next_state in self.arcs(states[len(table)], symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append((output, weight, state_ids[next_state]))
            table.append(row)
        return CompiledTransducer(table, [self.final(state) for state in states])


@dataclass(frozen=True)
class CompiledTransducer:
    """A transducer stored as a transition table by state and symbol. The start state is 0."""

    table: Sequence[Mapping[str, Sequence[Arc]]]
    finals: Sequence[float]

    def best_marks(
        self, inputs: Sequence[Mapping[str, float]], suffix: str
    ) -> list[tuple[float, str]]:
        """Return the best path weight and output symbol for each input position at which an
        accepting path emits a symbol ending in `suffix`.

        Uses one forward and one backward pass, so it runs in linear time for any number of matches.
        """
        forward = [{0: 1.0}]
        for symbol_weights in inputs:
            next_forward = {}
            for state, forward_weight in forward[-1].items():
                for symbol, input_weight in symbol_weights.items():
                    for _, arc_weight, next_state in self.table[state][symbol]:
                        path_weight = forward_weight * input_weight * arc_weight
                        if path_weight > next_forward.get(next_state, 0.0):
                            next_forward[next_state] = path_weight
            forward.append(next_forward)
        matches = []
        backward = {state: self.finals[state] for state in forward.pop()}
        for symbol_weights in reversed(inputs):
            prev_backward, best = {}, (0.0, "")
            for state, forward_weight in forward.pop().items():
                for symbol, input_weight in symbol_weights.items():
                    for output, arc_weight, next_state in self.table[state][symbol]:
                        backward_weight = (
                            input_weight * arc_weight * backward.get(next_state, 0.0)
                        )
                        if backward_weight > prev_backward.get(state, 0.0):
                            prev_backward[state] = backward_weight
                        if forward_weight * backward_weight > best[
                            0
                        ] and output.endswith(suffix):
                            best = forward_weight * backward_weight, output
            backward = prev_backward
            if best[0]:
                matches.append(best)
        return matches[::-1]
