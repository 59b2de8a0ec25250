"""Tests for corpus reports on the sample tables, against reference SQL, held-out labels or the input data."""

import hashlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import sha2

from ledgerflow.llm import reports
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("report", [reports.exact_dedup, reports.substring_dedup])
def test_report_matches_reference_sql(spark, sample_snapshot, report):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_snapshot}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql((reports.SQL_FOLDER / f"{report.__name__}.sql").read_text())
        )
    actual = report(spark, sample_snapshot).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_classifier_meets_per_class_accuracy_on_held_out_documents(
    spark, sample_snapshot
):
    labels_df = reports.read_table(spark, sample_snapshot, "labels")
    held_out_df = (
        reports.quality_classifier(spark, sample_snapshot)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.35


def test_bpe_round_trip_is_lossless(spark, sample_snapshot):
    docs_df = reports.read_table(spark, sample_snapshot, "documents")
    decoded_df = reports.bpe_round_trip(spark, sample_snapshot).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        decoded_df, collect_rows(docs_df.select("doc_id", sha2("text", 256)))
    )


def test_pii_spans_are_listed_and_hashed(spark, tmp_path):
    # The IP address and name are synthetic.
    docs_df = spark.createDataFrame(
        [(1, "é 10.0.0.1 or John Exampleton")], "doc_id long, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256(b"ip:2:10").hexdigest()
    expected = (1, 0, 1, 0, 0, digest, "ip:2:10,name:14:29")
    assert collect_rows(reports.personal_data(spark, str(tmp_path))) == [expected]
