"""Test ingestion and file splitting. All file contents, including malformed ones, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerflow.plans import cutting
from ledgerflow.plans.process import ProcessReport, ingest_and_process
from ledgerflow.schemas import SENDER, STANDARD_HEADER
from tests.support.builders import (
    make_parquet_bytes,
    read_files,
    utc,
    write_files,
)
from tests.support.compare import assert_same_rows
from tests.support.texts import TEXT_FRAGMENTS, split_expected_records

MIXED_INBOX = {
    "a/large.csv": '\ufeffh\r\n1\n\n"2\n2"\n3\n4\r\r\n5\n6',
    "b.csv.part": "h\r\n1\n\n2\n3\n",
    "c.parquet": make_parquet_bytes([{"txn_id": 1, SENDER: "x, y"}]),
    "empty.csv": "",
    "header only.csv": "a_long_header\n",
    "no rows.parquet": make_parquet_bytes([]),
    "notes.txt": "h\n1\n",
    "upper.CSV": "h\n1\n",
}
EXPECTED_MIXED_LANDING = {
    "data_0.csv": 'h\n1\n"2\n2"\n',
    "data_1.csv": "h\n3\n4\r\r\n5\n",
    "data_2.csv": "h\n6\n",
    "data_3.csv": MIXED_INBOX["b.csv.part"],
    "data_4.csv": f'{STANDARD_HEADER}\n1,"x, y",,,,,\n',
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def get_sent_paths(store) -> list[str]:
    return sorted(entry.path for entry in store.ledger_entries("sent").collect())


def test_header_counts_toward_chunk_size_but_not_part_size(spark, inbox, tmp_path):
    write_files(
        inbox, {f"{n_rows}.csv": "h\n" + "x\n" * n_rows for n_rows in (0, 2, 3, 7)}
    )
    records = cutting.read_numbered_records(spark, inbox)
    chunks = cutting.describe_chunks(
        cutting.write_chunks(records, tmp_path / "chunks", rows=3)
    )
    assert_same_rows(
        chunks.select("path", "chunk_id", "n_rows"),
        [
            ("2.csv", 0, 2),
            ("3.csv", 0, 2),
            ("3.csv", 1, 1),
            *zip(["7.csv"] * 3, range(3), (2, 3, 2)),
        ],
    )
    cutting.write_parts(records, tmp_path / "parts", rows=3)
    sizes = {"2_part_1": 2, "3_part_1": 3, "7_part_1": 3, "7_part_2": 3, "7_part_3": 1}
    assert read_files(tmp_path / "parts") == {
        f"{name}.csv": "h\n" + "x\n" * n for name, n in sizes.items()
    }


def test_chunks_preserve_all_records_in_order_for_random_text(spark, inbox, tmp_path):
    rng = random.Random(8)
    contents = {
        f"{n}.csv": "".join(rng.choices(TEXT_FRAGMENTS, k=30 * n)) for n in range(15)
    }
    write_files(inbox, contents)
    cutting.write_chunks(
        cutting.read_numbered_records(spark, inbox), tmp_path / "out", rows=3
    )
    expected = {}
    for path, text in contents.items():
        records = split_expected_records(text)
        for record_no, record in enumerate(records[1:], 1):
            expected.setdefault(
                f"{path}.chunk_{record_no // 3}.csv", records[:1]
            ).append(record)
    assert {
        path: split_expected_records(text)
        for path, text in read_files(tmp_path / "out").items()
    } == expected


def test_write_parts_can_omit_header_and_convert_delimiter(spark, inbox, tmp_path):
    write_files(inbox, {"sub/a.csv.csv": 'h;i\n1,5;"x;y"\n\ufeff2;\nbro"k"en;3\n'})
    cutting.write_parts(
        cutting.read_numbered_records(spark, inbox),
        tmp_path / "out",
        1,
        False,
        ";",
        ",",
    )
    assert read_files(tmp_path / "out") == {
        "sub/a.csv_part_1.csv": '"1,5",x;y\n',
        "sub/a.csv_part_2.csv": "\ufeff\ufeff2,\n",
        "sub/a.csv_part_3.csv": 'bro"k"en;3\n',
    }
