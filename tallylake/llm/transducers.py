"""Composable deterministic weighted transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]
    """The transition function, which maps a state and an input symbol to the outgoing arc."""

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. States are paired and weights multiplied."""

        def composed_arc(states: tuple, symbol: Hashable) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((self.start, other.start), composed_arc)


class ArcTable:
    """Transition table of reachable states. Outputs and weights are indexed by ``state * len(alphabet) + symbol``."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[Hashable]):
        states, arcs = [transducer.start], []
        for state in states:
            outgoing = [transducer.arc(state, symbol) for symbol in alphabet]
            states += [
                target
                for target in dict.fromkeys(arc.state for arc in outgoing)
                if target not in states
            ]
            arcs += outgoing
        self._first_arc_after = [
            states.index(arc.state) * len(alphabet) for arc in arcs
        ]
        self.outputs = [arc.output for arc in arcs]
        self.weights = np.array([arc.weight for arc in arcs])

    def path(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices of the arcs traversed from the start state for the given symbol indices."""
        offsets = self._first_arc_after
        return np.fromiter(
            accumulate(symbols.tolist(), lambda arc, symbol: offsets[arc] + symbol),
            int,
            len(symbols),
        )
