"""BagMinHash signatures (Ertl, 2018): components match with probability equal to the weighted Jaccard index.

Each unit (level) of an element's weight has its own Poisson process, whose points map to random components;
each component keeps its earliest point. Instead of visiting every level, one process represents a range of
levels and is split only if it has a point early enough to affect the signature. All randomness comes from
hashing the element and the range, so a level generates the same points in every bag that includes it.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgerflow.llm.tasks import ngram_hashes, splitmix64, word_hashes


class Bag(NamedTuple):
    """A multiset stored as sorted, distinct 64-bit elements and their integer weights."""

    elements: np.ndarray
    weights: np.ndarray


class _Processes(NamedTuple):
    """Poisson process state: bag index, seed, next point time, and weight above the start of the range."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    levels: np.ndarray

    def that_matter(self, horizons: np.ndarray) -> "_Processes":
        active_idx = np.flatnonzero(
            (self.time <= horizons[self.bag]) & (self.levels > 0)
        )
        return _Processes(*(field[active_idx] for field in self))


def build_shingle_bag(text: bytes, shingle_words: int) -> Bag:
    """Count a text's word shingles. A text under `shingle_words` words, even if empty, is one shingle."""
    words = word_hashes(text.split() or [b""])
    return Bag(
        *np.unique(
            ngram_hashes(words, min(shingle_words, len(words))), return_counts=True
        )
    )


def weighted_jaccard(left: Bag, right: Bag) -> float:
    """Return the sum of the element-wise minimum weights divided by the sum of the maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        left.elements, right.elements, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(left.weights[left_idx], right.weights[right_idx]).sum()
    return float(overlap / (left.weights.sum() + right.weights.sum() - overlap))


def compute_signatures(
    bags: Sequence[Bag], size: int, margin: float = 1.5
) -> np.ndarray:
    """Compute one signature per bag: the 64-bit hash of the earliest point in each of `size` components.

    Points are generated up to a time horizon by which most bags have filled every component. The remaining
    bags are retried with a later horizon, so `margin` affects only performance.
    """
    horizons = (
        size * (np.log(size) + margin) / np.array([bag.weights.sum() for bag in bags])
    )
    min_times = np.full(len(bags) * size, np.inf)
    signatures = np.zeros(len(bags) * size, np.uint64)
    for bag_idx, times, hashes in _generate_points(
        _concat_processes(_find_unit_processes(bags, horizons)), horizons
    ):
        slots = bag_idx * size + (hashes % np.uint64(size)).view(np.int64)
        np.minimum.at(min_times, slots, times)
        earliest_idx = np.flatnonzero(times == min_times[slots])
        signatures[slots[earliest_idx]] = hashes[earliest_idx]

    signatures = signatures.reshape(-1, size)
    unfilled = np.flatnonzero(min_times.reshape(-1, size).max(axis=1) > horizons)
    if len(unfilled):
        signatures[unfilled] = compute_signatures(
            [bags[i] for i in unfilled], size, margin + 4
        )
    return signatures


def _find_unit_processes(
    bags: Sequence[Bag], horizons: np.ndarray
) -> Iterator[_Processes]:
    """Yield single-level processes with a point within the horizon, splitting ranges 1, 2, 3-4, 5-8, etc."""
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.elements) for bag in bags])
    seeds, weights = map(np.concatenate, zip(*bags))
    offset = 0
    while len(seeds):
        seeds, width = splitmix64(seeds), max(offset, 1)
        processes = _Processes(
            bag_idx, seeds, _exponential_waiting_times(seeds) / width, weights - offset
        ).that_matter(horizons)
        offset += width
        while width > 1:
            width //= 2
            processes = _split_processes(processes, width).that_matter(horizons)
        yield processes
        has_more_levels = weights > offset
        bag_idx = bag_idx[has_more_levels]
        seeds = seeds[has_more_levels]
        weights = weights[has_more_levels]


def _split_processes(processes: _Processes, width: int) -> _Processes:
    """Bisect each range. A random half inherits the pending point; the other restarts from that time."""
    bag_idx, seeds, times, levels = processes
    halves = []
    for half in (0, 1):
        child_seeds = splitmix64(seeds ^ np.uint64(1 + half))
        waits = np.where(
            seeds & np.uint64(1) == half,
            0,
            _exponential_waiting_times(child_seeds) / width,
        )
        halves.append(
            _Processes(bag_idx, child_seeds, times + waits, levels - half * width)
        )
    return _concat_processes(halves)


def _generate_points(
    processes: _Processes, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bag index, time and hash for all points up to the horizon and some beyond, in growing batches."""
    drawn = 0
    while len(processes.bag):
        count = 1 + drawn // 2
        hashes = splitmix64(
            ~processes.seed + np.arange(drawn, drawn + count, dtype=np.uint64)[:, None]
        )
        times = np.vstack([processes.time, _exponential_waiting_times(hashes)]).cumsum(
            axis=0
        )
        yield np.tile(processes.bag, count), times[:-1].ravel(), hashes.ravel()
        processes = processes._replace(time=times[-1]).that_matter(horizons)
        drawn = drawn + count


def _exponential_waiting_times(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times with rate 1."""
    return -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _concat_processes(parts: Iterable[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))
