"""Remove incorrectly included files, such as resent or partial uploads, from the totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from ledgerflow.operators.skew import join_null_safe
from ledgerflow.operators.summaries import merge_summaries
from ledgerflow.plans import totals
from ledgerflow.plans.store import Store
from ledgerflow.plans.totals import FILE_SUMMARIES, HISTORY, SENDER_TOTALS, WITHDRAWN
from ledgerflow.schemas import SENDER, SUMMARY
from ledgerflow.session import materialise_checkpoint

LOG_MESSAGE = "WITHDRAWN"


def withdraw_files(store: Store, paths: DataFrame) -> DataFrame:
    """Permanently withdraw each given `path` that contributes to the totals, and republish the totals.

    Affected senders are re-aggregated from the stored summaries of their remaining files, so no
    transactions are read and even non-finite amounts are fully removed. A file that exists only in the
    imported history has no per-file summary and cannot be withdrawn.

    Returns `n_files`, `withdrawn_count` and the updated published totals for each affected sender.
    The call is idempotent and returns the same result when repeated.
    """
    totals.refresh_totals(store)
    batch_id = store.processing.next_batch_id()
    summaries = store.processing.read(FILE_SUMMARIES)
    matched_summaries = materialise_checkpoint(
        summaries.join(paths.select("path"), "path", "left_semi")
    )
    to_withdraw = totals.exclude_withdrawn(store, matched_summaries)
    if not to_withdraw.isEmpty():
        batch_id = totals.import_history(store, batch_id)
        files = to_withdraw.select("path").distinct()
        senders = to_withdraw.select(SENDER).distinct()
        remaining = totals.exclude_withdrawn(store, summaries).join(
            files, "path", "left_anti"
        )
        remaining = store.processing.read(HISTORY).union(
            remaining.select(*SUMMARY.names)
        )
        recomputed_totals = merge_summaries(
            join_null_safe(remaining, senders, [SENDER], "left_semi")
        )
        unaffected_totals = join_null_safe(
            store.processing.read(SENDER_TOTALS), senders, [SENDER], "left_anti"
        )
        with store.processing.batch(batch_id) as batch:
            batch.append(WITHDRAWN, files)
            store.log(batch, files.withColumn("status", lit(LOG_MESSAGE)))
            totals.publish_totals(
                store,
                batch,
                unaffected_totals.union(recomputed_totals.select(*SUMMARY.names)),
            )

    withdrawn_counts = matched_summaries.groupBy(SENDER).agg(
        count_distinct("path").alias("n_files"),
        F.sum("count_amount").alias("withdrawn_count"),
    )
    return join_null_safe(withdrawn_counts, store.summary(), [SENDER], "left").fillna(
        {"count_amount": 0}
    )
