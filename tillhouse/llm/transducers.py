"""Deterministic weighted finite-state transducers, and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# (target state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, feeding it this transducer's output. Weights are multiplied."""

        def compose_arc(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), compose_arc)


class ArcTable:
    """Transition table for a transducer's reachable states over the symbols 0, 1, 2 and so on."""

    def __init__(self, transducer: Transducer, symbols: Sequence[int]) -> None:
        states, arcs = [transducer.start], []
        for state in states:
            arcs.append([transducer.arc(state, symbol) for symbol in symbols])
            states.extend(target for target, _, _ in arcs[-1] if target not in states)
        self.targets = [[states.index(target) for target, _, _ in row] for row in arcs]
        self.weights = np.array([[weight for _, _, weight in row] for row in arcs])

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Consume ``symbols`` from the start state and return the weight of each arc traversed."""
        targets = self.targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self.weights[np.fromiter(path, np.int64, len(symbols)), symbols]
