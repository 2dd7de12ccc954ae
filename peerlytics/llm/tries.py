"""Double-array tries over word numbers, for walking from all places of many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DIGIT = 10
_WIDTH = 1 << DIGIT


class Trie(NamedTuple):
    """Phrases of one length. A word is a step of two digits; state s goes by digit d to base[s] + d if check there is s.

    `words` are the sorted symbols in use; `accepts` has the phrase's number at its last state, else -1.
    State 0 is the start. The last state is dead: nothing leads out of it.
    """

    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def numbers(self, symbols: np.ndarray) -> np.ndarray:
        """Each symbol's number from 1, or 0 if no phrase uses it."""
        at = np.minimum(np.searchsorted(self.words, symbols), len(self.words) - 1)
        return np.where(self.words[at] == symbols, at + 1, 0)

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states after one more word each."""
        for digits in (numbers >> DIGIT, numbers & (_WIDTH - 1)):
            after = self.base[states] + digits
            states = np.where(self.check[after] == states, after, len(self.base) - 1)
        return states


def build(phrases: np.ndarray) -> Trie:
    """The trie of distinct phrases of equal length, one row of symbols each."""
    words, numbers = np.unique(phrases, return_inverse=True)
    numbers = numbers.reshape(phrases.shape) + 1
    digits = np.stack([numbers >> DIGIT, numbers & (_WIDTH - 1)], axis=2).reshape(len(phrases), -1)
    node, nodes = np.zeros(len(phrases), dtype=np.int64), 1
    parents, labels = [], []  # of node 1, node 2 ...
    for column in digits.T:
        edges, node = np.unique(node * _WIDTH + column, return_inverse=True)
        parents.append(edges >> DIGIT)
        labels.append(edges & (_WIDTH - 1))
        node += nodes
        nodes += len(edges)
    parents, labels = np.concatenate(parents), np.concatenate(labels)
    base, size = _placed(parents, labels, nodes)
    place = np.concatenate([[0], base[parents] + labels])
    found = Trie(words, np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32))
    found.base[place] = base
    found.check[place[1:]] = place[parents]
    found.accepts[place[node]] = np.arange(len(phrases))
    return found


def _placed(parents: np.ndarray, labels: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node such that no two nodes' children share a place, and how many places there are.

    Nodes with many children go first. All nodes of similar size try random bases at the same time.
    """
    rng = np.random.default_rng(0)
    order = np.argsort(parents, kind="stable")
    parents, labels = parents[order], labels[order]
    children = np.bincount(parents, minlength=nodes)
    firsts = np.cumsum(children) - children
    base, taken = np.zeros(nodes, dtype=np.int64), np.zeros(4 * _WIDTH, dtype=bool)
    taken[0] = True
    for size in range(int(children.max()).bit_length(), 0, -1):
        waiting = np.flatnonzero((children >> (size - 1)) == 1)
        tries = 0
        while len(waiting):
            tries += 1
            if tries % 12 == 0 or 2 * (taken.sum() + children[waiting].sum()) > len(taken):
                taken = np.concatenate([taken, np.zeros(len(taken), dtype=bool)])
            counts = children[waiting]
            starts = np.cumsum(counts) - counts
            edges = np.arange(counts.sum()) + np.repeat(firsts[waiting] - starts, counts)
            bases = rng.integers(0, len(taken) - _WIDTH, len(waiting))
            places = np.repeat(bases, counts) + labels[edges]
            owner, claims = np.repeat(np.arange(len(waiting)), counts), np.zeros(len(taken), dtype=np.int64)
            claims[places] = owner
            fits = np.logical_and.reduceat(~taken[places] & (claims[places] == owner), starts)
            base[waiting[fits]] = bases[fits]
            taken[places[fits[owner]]] = True
            waiting = waiting[~fits]
    return base, len(taken) + _WIDTH + 1
