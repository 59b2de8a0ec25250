"""Continuously ingests an inbox or processes a store as files arrive.

Each micro-batch is a directory listing passed to the batch job. The job's ledger identifies new files
and makes replays idempotent, so a store can switch between streaming and batch runs.
Both streams poll every `poll_seconds`; if it is None, they process the available files and stop.
A poll skips reading the ledgers if the directory and store are unchanged since the previous poll.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.paths import LANDING_FOLDER
from ledgerflow.locations import PathLike
from ledgerflow.plans.ingest import IngestSettings, ingest_inbox
from ledgerflow.plans.process import ProcessSettings, process_pending
from ledgerflow.plans.store import Store
from ledgerflow.sinks.batch_tables import BatchTables
from ledgerflow.sources.listing import stream_listings
from ledgerflow.streaming.triggers import POLL_SECONDS, start_stream

_LOGGER = logging.getLogger(__name__)


def watch_inbox(
    store: Store,
    inbox: PathLike,
    settings: IngestSettings = IngestSettings(),
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Ingest each new file under `inbox` once, regardless of age. Files must arrive atomically."""

    def ingest_batch(listing: DataFrame, batch_id: int) -> bool:
        report = ingest_inbox(store, inbox, settings, listing)
        _LOGGER.info("poll %d: %s", batch_id, report)
        return report.n_unreadable == 0

    listings = stream_listings(store.spark, inbox)
    return _watch(listings, ingest_batch, store.ingestion, poll_seconds)


def watch_store(
    store: Store,
    settings: ProcessSettings = ProcessSettings(),
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Validate, summarise, publish, log and record each newly landed file once, regardless of age."""

    def process_batch(listing: DataFrame, batch_id: int) -> bool:
        _LOGGER.info("poll %d: %s", batch_id, process_pending(store, settings, listing))
        return True

    listings = stream_listings(store.spark, store.root, LANDING_FOLDER, spread_levels=0)
    return _watch(listings, process_batch, store.processing, poll_seconds)


def _watch(
    listings: DataFrame,
    job: Callable[[DataFrame, int], bool],
    state: BatchTables,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Run `job` when the listing or state changes, or when it last returned False to signal pending work."""
    last_completed_state = None

    def poll(listing: DataFrame, batch_id: int) -> None:
        nonlocal last_completed_state
        fingerprint = listing.agg(
            count("*"), bit_xor(xxhash64(*listing.columns))
        ).first()
        if (fingerprint, state.next_batch_id()) != last_completed_state:
            last_completed_state = (
                (fingerprint, state.next_batch_id()) if job(listing, batch_id) else None
            )

    return start_stream(listings, poll, state.root / "checkpoint", poll_seconds)
