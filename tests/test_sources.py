"""Tests for file listings and readers. All file contents, including malformed ones, are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerflow.locations import resolve_location
from ledgerflow.operators.validation import get_valid_transactions
from ledgerflow.sources.csv_files import scan_inferred
from ledgerflow.sources.ledger_text import read_text_ledgers
from ledgerflow.sources.listing import FileSet, list_files
from ledgerflow.sources.text_files import (
    find_files_with_rows,
    scan_listed_records,
    scan_numbered_lines,
    scan_numbered_records,
    scan_records,
)
from tests.support.builders import (
    make_csv_text,
    make_split_size_config,
    utc,
    with_settings,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import FILE_NAMES
from tests.support.texts import TEXT_FRAGMENTS, split_expected_records


def list_all_files(spark, folder) -> FileSet:
    return FileSet.of(folder, list_files(spark, folder))


@pytest.mark.parametrize("spread_levels", [0, 2])
def test_listing_includes_hidden_empty_nested_and_special_character_files(
    spark, tmp_path, spread_levels
):
    contents = {name: name for name in (*FILE_NAMES, "a/b/c/d/e.csv")} | {
        "empty.csv": ""
    }
    write_files(tmp_path, contents)
    listing_df = list_files(spark, tmp_path, spread_levels=spread_levels).select(
        "path", "length"
    )
    assert_same_rows(
        listing_df, [(name, len(text.encode())) for name, text in contents.items()]
    )


def test_listing_is_empty_for_missing_folder(spark, tmp_path):
    assert list_files(spark, tmp_path / "missing").isEmpty()


def test_paginated_listing_returns_all_files(spark, tmp_path):
    contents = {f"{number}.csv": "x" * number for number in range(7)}
    write_files(tmp_path, contents)
    (tmp_path / "vanished.csv").symlink_to(tmp_path / "nowhere")
    entries = [
        (child.base_name, child.size)
        for child in resolve_location(spark, tmp_path).paged_children(3)
    ]
    assert sorted(entries) == [(name, len(text)) for name, text in contents.items()]


def test_listing_pages_are_fetched_lazily(spark, tmp_path):
    names = [f"{number}.csv" for number in range(5)]
    write_files(tmp_path, dict.fromkeys(names, "x"))
    children = resolve_location(spark, tmp_path).paged_children(2)
    first_child = next(children)
    write_files(tmp_path, dict.fromkeys(names, "xx"))
    assert [child.size for child in (first_child, *children)] == [1, 1, 2, 2, 2]


def test_paths_and_uris_resolve_to_same_location(spark, tmp_path):
    path_variants = [
        f"{tmp_path}/a b%20",
        f"file:{tmp_path}/a b%20/",
        f"file://{tmp_path}/x/../a b%20",
    ]
    assert {resolve_location(spark, variant).path for variant in path_variants} == {
        f"{tmp_path}/a b%20"
    }


def test_records_are_numbered_across_splits_and_tasks(spark, tmp_path):
    rng = random.Random(3)
    contents = {
        f"{n}.csv": "".join(rng.choices(TEXT_FRAGMENTS, k=12 * n)) for n in range(12)
    }
    write_files(tmp_path, contents)
    with with_settings(spark, make_split_size_config(7)):
        numbered_df = scan_numbered_records(list_all_files(spark, tmp_path))
    expected = [
        (path, len(split_expected_records(text, True)) - 1, number, record)
        for path, text in contents.items()
        for number, record in enumerate(split_expected_records(text, True))
    ]
    assert_same_rows(numbered_df.drop("line_pos"), expected)


def test_each_file_with_header_is_counted_once_across_splits(spark, tmp_path):
    contents = {
        "blank.csv": " \n" * 9,
        "header.csv": "a_long_header",
        "late.csv": "\ufeff" + "\n" * 20 + "h\n1\n2\n",
        "quoted.csv": 'h\n"' + "a\n" * 20 + '"\n2\n3',
    }
    write_files(tmp_path, contents)
    with with_settings(spark, make_split_size_config(7)):
        counts_df = scan_numbered_lines(list_all_files(spark, tmp_path)).counts
    assert_same_rows(counts_df, [("header.csv", 0), ("late.csv", 2), ("quoted.csv", 3)])


@pytest.mark.parametrize("quoted_line_feeds", [True, False])
def test_single_and_multi_split_files_are_scanned_consistently(
    spark, tmp_path, quoted_line_feeds
):
    rng = random.Random(6)
    contents = {
        f"{n}.csv": "".join(rng.choices(TEXT_FRAGMENTS, k=5 * n)) for n in range(20)
    }
    write_files(tmp_path, contents)
    with with_settings(spark, make_split_size_config(50)):
        records = sorted(
            collect_rows(
                scan_records(list_all_files(spark, tmp_path), quoted_line_feeds)
            )
        )
    expected = [
        (path, record.split("\n")[0].rstrip("\r") if record.count('"') % 2 else record)
        for path in sorted(contents)
        for record in split_expected_records(contents[path], quoted_line_feeds)
    ]
    actual = [
        (path, text.rstrip("\r") if text.count('"') % 2 else text)
        for path, _, text in records
    ]
    assert actual == expected


def test_finds_data_record_after_long_header_and_blank_lines(spark, tmp_path):
    long_header = '"' + "a\n" * 100_000 + '"\n' + " \n" * 100_000
    write_files(
        tmp_path,
        {"none.csv": long_header, "one.csv": long_header + "x", "empty.csv": ""},
    )
    assert_same_rows(
        find_files_with_rows(list_all_files(spark, tmp_path)), [("one.csv",)]
    )


def test_file_added_after_listing_is_not_read(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "one\n"})
    files = list_all_files(spark, tmp_path)
    write_files(tmp_path, {"b.csv": "two\n"})
    assert_same_rows(scan_records(files), [("a.csv", 0, "one")])


def test_listed_files_are_read_once_regardless_of_name(spark, store):
    write_files(
        store,
        {name: make_csv_text(("a", 1)) for name in (*FILE_NAMES, "not listed.csv")},
    )
    records_df = scan_listed_records(spark, store.root, FILE_NAMES * 2)
    assert_same_rows(
        get_valid_transactions(records_df).select("path"),
        [(name,) for name in FILE_NAMES],
    )


def test_listed_files_preserve_line_order_across_splits(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "".join(f"{number}\n" for number in range(3000))})
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = scan_listed_records(spark, tmp_path, ["a.csv"])
        assert [int(row[2]) for row in sorted(collect_rows(records_df))] == list(
            range(3000)
        )


def test_missing_listed_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_listed_records(spark, tmp_path, ["missing.csv"])


def test_schema_inference_accepts_any_header_but_rejects_mismatched_headers(
    spark, tmp_path
):
    write_files(tmp_path, {"[a].csv": 'n,who\n1,"x ""y"""\n', "b.csv": "n,who\n2.5,\n"})
    write_files(tmp_path, {"swapped.csv": "who,n\nz,3\n"})
    inferred_df = scan_inferred(spark, tmp_path, ["[a].csv", "b.csv"])
    assert inferred_df.dtypes == [("n", "double"), ("who", "string")]
    assert_same_rows(inferred_df, [(1.0, 'x "y"'), (2.5, None)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_inferred(spark, tmp_path, ["b.csv", "swapped.csv"]).collect()


def test_read_text_ledgers_handles_files_folders_and_missing_paths(spark, tmp_path):
    write_files(
        tmp_path, {"one.txt": ";a; b\n;;a", "two/x.txt": "c", "two/y.txt": "d;"}
    )
    ledger_paths = {
        "sent": tmp_path / "one.txt",
        "processed": tmp_path / "two",
        "error": tmp_path / "no",
    }
    assert_same_rows(
        read_text_ledgers(spark, ledger_paths),
        [
            ("sent", "a"),
            ("sent", " b\n"),
            ("sent", "a"),
            ("processed", "c"),
            ("processed", "d"),
        ],
    )
