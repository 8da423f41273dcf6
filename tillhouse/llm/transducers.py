"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Arc(NamedTuple):
    """A transition, with its output symbol, next state and weight."""

    output: Hashable
    state: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state, a transition function and a predicate for final states."""

    start: Hashable
    step: Callable[[Any, Any], Iterable[Arc]]
    is_final: Callable[[Any], bool] = lambda state: True
    _table: dict = field(default_factory=dict, repr=False, compare=False)

    def arcs(self, state: Hashable, symbol: Hashable) -> tuple[Arc, ...]:
        """Return the outgoing arcs of ``state`` for ``symbol``, memoizing the result of ``step``."""
        if (state, symbol) not in self._table:
            self._table[state, symbol] = tuple(self.step(state, symbol))
        return self._table[state, symbol]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, returning a transducer over state pairs that feeds this one's output into it."""

        def step(states: tuple, symbol: Hashable) -> Iterable[Arc]:
            for first in self.arcs(states[0], symbol):
                for second in other.arcs(states[1], first.output):
                    yield Arc(
                        second.output,
                        (first.state, second.state),
                        first.weight * second.weight,
                    )

        def is_final(states: tuple) -> bool:
            return self.is_final(states[0]) and other.is_final(states[1])

        return Transducer((self.start, other.start), step, is_final)
