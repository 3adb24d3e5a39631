"""Minimum-cost path search with lexicographic tie-breaking that never copies a symbol sequence.

Comparing and copying whole edit strings would make the search quadratic in the conversation length.
Instead, paths share prefixes as linked nodes, and binary lifting lets extension and comparison take logarithmic time.
"""

from collections.abc import Iterable
from typing import NamedTuple

from txrisk.session import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_MODULUS = 2**61 - 1

_HASH_BASE = 1_000_003


class Prefix:
    """An immutable sequence of small integers, stored as its last ``symbol`` and its ``ancestors`` 1, 2, 4, ... symbols back."""

    __slots__ = ("ancestors", "digest", "length", "modulus", "symbol")

    def __init__(self, modulus: int = HASH_MODULUS):
        """Create the empty sequence. A small ``modulus`` causes hash collisions, which affect speed but not results."""
        self.ancestors = []
        self.digest = 0
        self.length = 0
        self.modulus = modulus
        self.symbol = -1

    def then(self, symbol: int) -> "Prefix":
        """Return a new sequence with ``symbol`` appended."""
        child = Prefix(self.modulus)
        child.symbol, child.length = symbol, self.length + 1
        child.digest = (self.digest * _HASH_BASE + symbol + 1) % self.modulus
        ancestors = child.ancestors = [self]
        while len(ancestors[-1].ancestors) >= len(ancestors):
            ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])
        return child

    def cut_to(self, length: int) -> "Prefix":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: "Prefix") -> bool:
        """Compare two sequences with the same root lexicographically, by finding their longest common prefix.

        The search jumps to ancestors while their digests differ. Equal digests on distinct nodes may be
        a hash collision, so the search continues towards the root until both sides reach the same node.
        """
        left = self.cut_to(other.length)
        right = other.cut_to(self.length)
        is_less = self.length < other.length
        while left is not right:
            for level in reversed(range(len(left.ancestors))):
                if (
                    level < len(left.ancestors)
                    and left.ancestors[level].digest != right.ancestors[level].digest
                ):
                    left = left.ancestors[level]
                    right = right.ancestors[level]
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def symbols(self) -> list[int]:
        node, reversed_symbols = self, []
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]


class Transition(NamedTuple):
    """A weighted edge between two states that appends ``symbol`` to the audit trail."""

    source: int
    target: int
    cost: int
    symbol: int


class Path(NamedTuple):
    """A path ordered by cost, then lexicographically by audit trail."""

    cost: int
    audit: Prefix


Frontier = dict[int, Path]


def start_at(state: int, modulus: int = HASH_MODULUS) -> Frontier:
    return {state: Path(0, Prefix(modulus))}


def advance(
    front: Frontier, moves: Iterable[Transition], may_stay: bool = False
) -> Frontier:
    """Return the best path to each state after exactly one transition in ``moves``, or at most one if ``may_stay`` is set."""
    next_frontier = dict(front) if may_stay else {}
    for source, target, cost, symbol in moves:
        if source in front:
            total_cost = front[source].cost + cost
            best_path = next_frontier.get(target)
            if best_path is None or total_cost <= best_path.cost:
                candidate = Path(total_cost, front[source].audit.then(symbol))
                if best_path is None or candidate < best_path:
                    next_frontier[target] = candidate
    return next_frontier
