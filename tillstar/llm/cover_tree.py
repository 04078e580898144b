"""Exact search for near pairs of unit vectors with two cover trees.

A node covers vectors around its first one.  The reach of a node's children is half its own,
and the first child has the node's own centre, so levels are nested.  Two nodes whose centres
lie further apart than both radii allow hold no near pair; two that lie close enough hold
near pairs only.  Neither kind is opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF_SIZE = 16
MARGIN = 1e-6  # distances from cosines are exact to about 1e-8


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the unit vectors ``a`` and ``b``."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


@dataclass
class Node:
    """Members are numbers of vectors; the first is the centre.  Leaves have no children."""

    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def opened(self) -> list[Node]:
        return self.children or [self]


def cover_tree(vectors: np.ndarray) -> Node:
    """A tree over all of ``vectors``, which has at least one."""

    def node(members: np.ndarray) -> Node:
        return Node(members, float(distances(vectors[members[:1]], vectors[members]).max()))

    root = node(np.arange(len(vectors)))
    waiting = [(root, root.radius)]
    while waiting:
        parent, reach = waiting.pop()
        if len(parent.members) <= LEAF_SIZE or parent.radius <= MARGIN:
            continue
        reach = min(reach, parent.radius) / 2
        rest = parent.members
        while len(rest):
            near = distances(vectors[rest[:1]], vectors[rest])[0] <= reach
            near[0] = True
            parent.children.append(node(rest[near]))
            rest = rest[~near]
        waiting += [(child, reach) for child in parent.children]
    return root


def near_groups(
    a: tuple[np.ndarray, Node], b: tuple[np.ndarray, Node], cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Members of both trees and which of their pairs are near; None if all are.

    Every near pair comes once.  A tree compared with itself gives groups of members with
    themselves too, where each pair and its mirror image come together.
    """
    (left, top), (right, other) = a, b
    reach = float(np.sqrt(2.0 - 2.0 * cosine))
    waiting = [(top, other)]
    while waiting:
        x, y = waiting.pop()
        if x is y and 2 * x.radius < reach - MARGIN:
            yield x.members, y.members, None
            continue
        if not x.children and not y.children:
            near = left[x.members] @ right[y.members].T >= cosine
            if near.any():
                yield x.members, y.members, near
            continue
        xs, ys = x.opened(), y.opened()
        apart = distances(left[[n.members[0] for n in xs]], right[[n.members[0] for n in ys]])
        radii = np.add.outer([n.radius for n in xs], [n.radius for n in ys])
        whole = apart + radii < reach - MARGIN
        open_pairs = apart - radii <= reach + MARGIN
        if x is y:
            open_pairs = np.triu(open_pairs)
            np.fill_diagonal(whole, False)
        for i, j in zip(*np.nonzero(open_pairs)):
            if whole[i, j]:
                yield xs[i].members, ys[j].members, None
            else:
                waiting.append((xs[i], ys[j]))
