"""Joining sets by a prefix tree over their ordered elements.

Each set is a sorted array. Sets that start alike share a path; an edge holds
the elements up to where its sets part. A search walks down the tree with the
overlap found so far, so shared beginnings are compared once, and leaves a
subtree as soon as the elements left on either side cannot reach the overlap
that the similarity asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starmart.llm.components import Groups


class _Node:
    __slots__ = ("edge", "children", "members", "smallest", "largest")

    def __init__(self, edge: np.ndarray, size: int):
        self.edge, self.children, self.members = edge, {}, []
        self.smallest = self.largest = size


class PrefixTree:
    """Sets added one by one; ``percent`` is the Jaccard similarity from which two sets link."""

    def __init__(self, percent: int):
        self.percent, self.root = percent, _Node(np.zeros(0, np.uint64), 0)
        self.root.smallest = 1 << 60

    def add(self, row: np.ndarray, member: int) -> None:
        node, at = self.root, 0
        while True:
            node.smallest, node.largest = min(node.smallest, len(row)), max(node.largest, len(row))
            if at == len(row):
                node.members.append(member)
                return
            child = node.children.get(int(row[at]))
            if child is None:
                leaf = _Node(row[at:], len(row))
                leaf.members.append(member)
                node.children[int(row[at])] = leaf
                return
            n = min(len(child.edge), len(row) - at)
            apart = np.flatnonzero(child.edge[:n] != row[at:at + n])
            n = int(apart[0]) if len(apart) else n
            if n < len(child.edge):  # part the edge here
                upper = _Node(child.edge[:n], child.smallest)
                upper.largest = child.largest
                child.edge = child.edge[n:]
                upper.children[int(child.edge[0])] = child
                node.children[int(row[at])] = child = upper
            node, at = child, at + n

    def partners(self, row: np.ndarray, skip) -> Iterator[int]:
        """Members similar enough to ``row``; those for which ``skip`` holds are not looked at."""
        size, p = len(row), self.percent
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, depth, overlap = stack.pop()
            if size * 100 < p * node.smallest or node.largest * 100 < p * size:
                continue
            if not node.children and all(map(skip, node.members)):
                continue
            place = np.searchsorted(row, node.edge)
            overlap += int((row[np.minimum(place, size - 1)] == node.edge).sum())
            depth += len(node.edge)
            # Jaccard >= p%  <=>  (100 + p) * overlap >= p * (both sizes together)
            if (100 + p) * overlap >= p * (size + depth):
                yield from (m for m in node.members if not skip(m))
            reach = overlap + min(size - int(place[-1]), node.largest - depth)
            if node.children and (100 + p) * reach >= p * (size + max(node.smallest, depth + 1)):
                stack += [(child, depth, overlap) for child in node.children.values()]


def spanning_links(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Links that join all sets connected by similarity, without listing all similar pairs.

    ``known`` gives labels of sets known to be connected; these aren't compared again.
    """
    groups, tree, first = Groups(len(sets)), PrefixTree(percent), {}
    for i, label in enumerate(known or ()):
        groups.join(first.setdefault(label, i), i)
    for i, row in enumerate(sets):
        for j in tree.partners(row, lambda m: groups.root(m) == groups.root(i)):
            if groups.join(i, j):
                yield i, j
        tree.add(row, i)
