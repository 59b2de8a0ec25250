"""Builds a suffix tree for a small group of suffixes and finds maximal repeats at its deep internal nodes."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count
from operator import ne
from typing import NamedTuple


class Suffix(NamedTuple):
    """The symbols starting at a position, with the left context stored in reverse order in `before`."""

    symbols: Sequence
    before: Sequence
    owner: int | None
    leaf: bytes


@dataclass
class Node:
    """An internal node whose `leaves` have a longest common prefix (LCP) of `depth` symbols."""

    depth: int
    leaves: list[Suffix]


def iter_internal_nodes(suffixes: Iterable[Suffix]) -> Iterator[Node]:
    """Yield internal nodes in post-order, inserting sorted suffixes along the tree's rightmost path."""
    sorted_suffixes = sorted(suffixes, key=lambda suffix: suffix.symbols)
    lcp_array = [
        _common_prefix_length(a.symbols, b.symbols)
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    stack: list[Node] = []
    for suffix, lcp in zip(sorted_suffixes, [*lcp_array, -1]):
        subtree_leaves = [suffix]
        while stack and stack[-1].depth > lcp:
            node = stack.pop()
            node.leaves += subtree_leaves
            yield node
            subtree_leaves = node.leaves
        if not stack or stack[-1].depth < lcp:
            stack.append(Node(lcp, []))
        stack[-1].leaves += subtree_leaves


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterable[tuple[Suffix, int, int]]:
    """Return each suffix in a repeat of at least `min_length` symbols, with its maximum left and right extents.

    A node's string is already right-maximal. To extend it to the left, the node's leaves are sorted by
    left context, so that each leaf's longest match is with its nearest eligible neighbour.
    """
    repeats_by_leaf = {}
    for node in iter_internal_nodes(suffixes):
        min_left = min_length - node.depth
        candidates = [
            suffix for suffix in node.leaves if len(suffix.before) >= min_left
        ]
        candidates.sort(key=lambda suffix: suffix.before)
        for suffix, neighbour in (
            *_pair_with_predecessors(candidates),
            *_pair_with_predecessors(candidates[::-1]),
        ):
            if (
                left := _common_prefix_length(suffix.before, neighbour.before)
            ) >= min_left:
                _, max_left, max_right = repeats_by_leaf.get(
                    suffix.leaf, (suffix, 0, 0)
                )
                repeats_by_leaf[suffix.leaf] = (
                    suffix,
                    max(left, max_left),
                    max(node.depth, max_right),
                )
    return repeats_by_leaf.values()


def _pair_with_predecessors(
    suffixes: Iterable[Suffix],
) -> Iterator[tuple[Suffix, Suffix]]:
    """Pair each suffix with its nearest predecessor that has a smaller owner.

    If owners are None, the immediate predecessor is used.
    """
    stack: list[Suffix] = []
    for suffix in suffixes:
        while stack and suffix.owner is not None and stack[-1].owner >= suffix.owner:
            stack.pop()
        if stack:
            yield suffix, stack[-1]
        stack.append(suffix)


def _common_prefix_length(a: Sequence, b: Sequence) -> int:
    return next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
