"""Collapse long periodic runs, such as padding, before searching a text for duplicate substrings.

A periodic run produces an anchor in every period, and at every byte in the worst case. Shortened to one
window plus one period, it still contains all of its distinct windows and still repeats throughout, so
the search removes exactly the same content.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

# Stride between probes, in windows. Any run that is missed is short and is searched uncollapsed.
PROBE_WINDOWS = 8


class CollapsedText(NamedTuple):
    """A collapsed `text` and the offsets of its `cuts`. `lost[i]` counts bytes removed by the first i cuts."""

    text: bytes
    cuts: list[int]
    lost: list[int]

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span back to the original text, including bytes removed at its start or within it."""
        return (
            start + self.lost[bisect_left(self.cuts, start)],
            end + self.lost[bisect_left(self.cuts, end)],
        )


def collapse_periodic_runs(text: bytes, window: int) -> CollapsedText:
    """Remove redundant repetitions from long runs with a period of at most `window` bytes."""
    parts = []
    cuts = []
    removed_totals = [0]
    cursor = 0
    for start, end, period in _find_periodic_runs(text, window):
        excess_bytes = (end - start - window - period) // period * period
        parts.append(text[cursor:start])
        cuts.append(start - removed_totals[-1])
        removed_totals.append(removed_totals[-1] + excess_bytes)
        cursor = start + excess_bytes
    return CollapsedText(b"".join([*parts, text[cursor:]]), cuts, removed_totals)


def _find_periodic_runs(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for disjoint runs at least one window plus one period long."""
    start = 0
    while start + window < len(text):
        end = start
        next_match = text.find(
            text[start : start + window], start + 1, start + 2 * window
        )
        if next_match >= 0:
            period = next_match - start
            while text.startswith(text[end : end + window], end + period):
                end += window
            yield start, end + period, period
        start = end + PROBE_WINDOWS * window
