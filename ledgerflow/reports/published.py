"""Reports that publish their result to the `output` store, then read it back and return it."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.summaries import summarise
from ledgerflow.plans import repair, results
from ledgerflow.plans.store import Store
from ledgerflow.session import new_scratch_path
from ledgerflow.sources.snapshot import read_ledger_entries, read_table

# Predefined queries for `save_named_query`.
LARGE_AMOUNTS = """
    SELECT account_sender_name, count(*) AS n_large
    FROM transactions
    WHERE amount > 400000 AND amount < double('Infinity')
    GROUP BY account_sender_name
"""
COUNTRY_TOTALS = """
    SELECT sender_country, count(*) AS n_rows, sum(amount) AS sum_amount
    FROM transactions
    GROUP BY sender_country
"""


def publish_result(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Publish the sender summary of all transactions."""
    store = Store(spark, output or new_scratch_path(spark, "store"))
    store.publish_summary(summarise(read_table(spark, snapshot, "txn_rows")))
    return store.summary()


def rebuild_summary_from_ledger(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Rebuild the sender summary from exactly the files in the processed ledger."""
    store = Store(spark, output or new_scratch_path(spark, "store"))
    repair.rebuild_summary(
        store,
        read_table(spark, snapshot, "txn_rows"),
        read_ledger_entries(spark, snapshot),
    )
    return store.summary()


def save_named_query(
    spark: SparkSession,
    snapshot: str,
    output: str | None = None,
    sql: str = LARGE_AMOUNTS,
    name: str = "large_amounts",
) -> DataFrame:
    """Publish the result of `sql` on the `transactions` view. By default, count large amounts per sender."""
    store = Store(spark, output or new_scratch_path(spark, "store"))
    return results.save_named_query(
        store, read_table(spark, snapshot, "txn_rows"), sql, name
    )
