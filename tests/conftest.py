"""Makes the shared fixtures available to all tests."""

from tests.support.fixtures import (
    awkward_snapshot,
    empty_snapshot,
    sample_snapshot,
    snapshot,
    spark,
    store,
)

__all__ = [
    "awkward_snapshot",
    "empty_snapshot",
    "sample_snapshot",
    "snapshot",
    "spark",
    "store",
]
