"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from ledgerflow.cli import REPORTS
from ledgerflow.schemas import STANDARD_HEADER, TRANSACTION_COLUMNS
from tests.support.builders import utc
from tests.support.compare import assert_same_rows
from tests.support.snapshots import write_snapshot

# WIDE_TILDE sorts before SMILE in UTF-8, but after it in UTF-16.
WIDE_TILDE, SMILE = "～", "\U0001f642"
FIRST_DAY = date(2024, 1, 1)


def timestamp_at(seconds: float) -> datetime:
    return utc(2024, 1, 1) + timedelta(seconds=seconds)


def make_transaction(
    sender=None,
    amount=None,
    *,
    txn_id=None,
    country=None,
    booked=None,
    memo=None,
    path="p",
    landed=0,
):
    booked_at = None if booked is None else timestamp_at(booked)
    return (
        txn_id,
        sender,
        amount,
        None,
        country,
        booked_at,
        memo,
        path,
        timestamp_at(landed),
    )


def log(*entries: tuple[int, str, str]) -> list[tuple]:
    lines = (
        f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S} (utc) :: {name} :: {message}"
        for seconds, name, message in entries
    )
    return list(enumerate(lines))


def listed(*paths: str) -> list[tuple]:
    return [(path, 10**index, timestamp_at(0)) for index, path in enumerate(paths)]


def make_line_rows(**files: list[str]) -> list[tuple]:
    return [
        (path, line_pos, line)
        for path, lines in files.items()
        for line_pos, line in enumerate(lines)
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](
        spark, write_snapshot(tmp_path, **tables)
    )


def test_comparison_weights_old_results_by_count_and_matches_null_sender(report):
    old_rows = [
        (0, None, 9.0, None, 2.0, 1),
        (1, None, 9.0, 0.0, 18.0, 3),
        (0, "gone", None, None, None, 5),
    ]
    old_rows += [(0, "zero", 0.0, 1.0, 0.0, 2)]
    new_rows = [
        make_transaction(None, 10.0),
        make_transaction("zero", 1.0),
        make_transaction("new"),
    ]
    assert_same_rows(
        report("compare_with_old_results", old_results=old_rows, txn_rows=new_rows),
        [
            (None, "both", 4, 5.0, 1, 10.0, 2.0),
            ("gone", "old_only", 0, None, 0, None, None),
            ("zero", "both", 2, 0.0, 1, 1.0, None),
            ("new", "new_only", 0, None, 0, None, None),
        ],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(report):
    assert_same_rows(
        report(
            "country_rollup",
            txn_rows=[
                make_transaction(None, 1.0),
                make_transaction(None, 3.0),
                make_transaction("a", 5.0, country="FR"),
            ],
        ),
        [
            ("sender", None, None, 2.0, math.sqrt(2), 4.0, 2),
            ("country", None, None, 2.0, math.sqrt(2), 4.0, 2),
            ("sender", "FR", "a", 5.0, None, 5.0, 1),
            ("country", "FR", None, 5.0, None, 5.0, 1),
            ("total", None, None, 3.0, 2.0, 9.0, 3),
        ],
    )


def test_single_nonzero_amount_is_outlier_with_at_least_eleven_rows(report):
    rows = [make_transaction(None, 0.0)] * 10 + [
        make_transaction(None, -7.0),
        make_transaction(None, math.inf),
    ]
    rows += [make_transaction("a", 0.0)] * 9 + [make_transaction("a", 7.0)]
    assert_same_rows(
        report("amount_outliers", txn_rows=rows),
        [(None, None, -7.0, "p", -10 / math.sqrt(11))],
    )


def test_quartiles_are_interpolated_and_include_duplicate_amounts(report):
    rows = [
        make_transaction(None, amount) for amount in (50.0, 10.0, 10.0, 2.0, math.nan)
    ] + [make_transaction("a", 7.0), make_transaction("b")]
    assert_same_rows(
        report("sender_amount_quartiles", txn_rows=rows),
        [(None, 4, 2.0, 8.0, 10.0, 20.0, 50.0), ("a", 1, 7.0, 7.0, 7.0, 7.0, 7.0)],
    )


def test_name_variants_normalize_case_spaces_and_unicode_form_but_not_accents_or_tabs(
    report,
):
    names = ["café x", " CAFE\u0301  X", "cafe x", "café\tx", "", " ", None]
    assert_same_rows(
        report(
            "sender_name_variants",
            txn_rows=[make_transaction(name, 1.0) for name in names],
        ),
        [("café x", " CAFE\u0301  X", 2, 2, 2.0)],
    )


def test_column_profile_normalizes_signed_zeros_and_nans_and_counts_code_points(report):
    rows = [
        make_transaction("", 0.0),
        make_transaction("", -0.0),
        make_transaction("", math.nan, memo=SMILE * 2),
        make_transaction(None, math.nan, txn_id=1),
    ]
    all_null_profiles = [
        (name, 4, 4, 0, 0, None)
        for name in ("account_receiver_name", "sender_country", "booked_at")
    ]
    assert_same_rows(
        report("column_profile", txn_rows=rows),
        [
            ("txn_id", 4, 3, 1, 1, None),
            ("account_sender_name", 4, 1, 1, 3, 0),
            ("amount", 4, 0, 2, 2, None),
            ("memo", 4, 3, 1, 1, 2),
            *all_null_profiles,
        ],
    )


def test_delay_of_exactly_one_day_is_not_late(report):
    booking_offsets = {1.0: -86_400, 2.0: -86_400.1, 4.0: 0.9, 8.0: 1, 16.0: None}
    rows = [
        make_transaction("a", amount, booked=seconds, landed=0.5)
        for amount, seconds in booking_offsets.items()
    ]
    assert_same_rows(
        report("late_arrivals", txn_rows=rows), [(FIRST_DAY, 5, 1, 1, 1, 2.0, 86_401)]
    )


def test_only_identical_rows_with_txn_id_count_as_duplicates(report):
    rows = [make_transaction(None, 1.0, txn_id=1, path=path) for path in "ppq"] + [
        make_transaction(None, 10.0, txn_id=1)
    ]
    rows += [make_transaction(None, 100.0)] * 2 + [make_transaction("a", 1.0)] * 2
    assert_same_rows(
        report("double_count_impact", txn_rows=rows), [(None, 6, 2, 2.0, 211.0)]
    )


def test_transitively_overlapping_files_are_grouped_under_first_path_in_byte_order(
    report,
):
    ids_by_path = {
        SMILE: [1],
        SMILE * 2: [1, 2, 2],
        WIDE_TILDE: [2, None],
        "alone": [3, 3, None],
    }
    rows = [
        make_transaction(txn_id=txn_id, path=path)
        for path in ids_by_path
        for txn_id in ids_by_path[path]
    ]
    assert_same_rows(
        report("overlapping_file_groups", txn_rows=rows),
        [
            (SMILE, WIDE_TILDE, 3, 1),
            (SMILE * 2, WIDE_TILDE, 3, 2),
            (WIDE_TILDE, WIDE_TILDE, 3, 1),
            ("alone", "alone", 1, 0),
        ],
    )


def test_headers_are_classified_as_standard_reordered_or_different(report):
    reversed_header = ",".join(reversed(TRANSACTION_COLUMNS))
    line_rows = make_line_rows(
        a=[f"\N{ZERO WIDTH NO-BREAK SPACE}{STANDARD_HEADER}\r", "x"],
        b=[" ", STANDARD_HEADER],
        c=[reversed_header],
        d=["amount,,Memo"],
        e=['memo"'],
    )
    assert_same_rows(
        report("header_drift", landed_lines=line_rows),
        [
            (STANDARD_HEADER, "standard", 2, 1, 0, 0),
            (reversed_header, "reordered", 1, 0, 0, 0),
            ("amount,,Memo", "different", 1, 0, 6, 2),
            ('memo"', "different", 1, 0, 7, 0),
        ],
    )


def test_single_value_determines_inferred_type_unless_field_count_mismatches(report):
    records = [
        "a,b,c,d,",
        f"{2**63 - 1},{2**63},NaN,2024-02-29 00:00:00,",
        "-1,1,1,,",
        "x,x",
    ]
    assert_same_rows(
        report("infer_csv_types", landed_lines=make_line_rows(f=records)),
        [
            ("f", 1, "a", "bigint", 2),
            ("f", 2, "b", "double", 2),
            ("f", 3, "c", "string", 2),
            ("f", 4, "d", "timestamp", 1),
            ("f", 5, None, "string", 0),
        ],
    )


def test_latency_percentiles_use_nearest_rank_and_ignore_outcomes_before_landing(
    report,
):
    files = [(f"datas/{n}", 1, timestamp_at(0.9)) for n in range(21)] + [
        ("datas/late", 1, timestamp_at(86_400))
    ]
    lines = log(
        *((n, f"datas/{n}", "PROCESSED") for n in range(21)),
        (86_399, "datas/late", "ERROR"),
    )
    assert_same_rows(
        report("processing_latency", store_objects=files, log_lines=lines),
        [
            (FIRST_DAY, 21, 21, 10.0, 10, 19, 20),
            (date(2024, 1, 2), 1, 0, None, None, None, None),
        ],
    )


def test_file_completed_on_hour_boundary_counts_in_previous_hour_backlog(report):
    files = [
        ("datas/a", 5, timestamp_at(3599.9)),
        ("datas/never", 70, timestamp_at(3 * 3600)),
        ("other", 1, timestamp_at(0)),
    ]
    assert_same_rows(
        report(
            "backlog_by_hour",
            store_objects=files,
            log_lines=log((3600, "datas/a", "ERROR")),
        ),
        [
            (timestamp_at(0), 1, 0, 1, 5),
            (timestamp_at(3600), 0, 1, 0, 0),
            (timestamp_at(3 * 3600), 1, 0, 1, 70),
        ],
    )


def test_gap_of_exactly_sixty_seconds_starts_new_run(report):
    lines = log(
        (119, "b", "PROCESSED"),
        (0, "a", "ERROR"),
        (59, "a", "PROCESSED"),
        (90, "c", "OTHER"),
    )
    assert_same_rows(
        report("processing_runs", log_lines=lines),
        [
            (timestamp_at(0), timestamp_at(59), 2, 1, 1, None),
            (timestamp_at(119), timestamp_at(119), 1, 0, 1, 60),
        ],
    )


def test_batch_ends_at_exact_size_and_oversized_file_skips_batch_number(report):
    batch_bytes = 10_485_760
    first_path = f"datas/{WIDE_TILDE}"
    second_path = f"datas/{SMILE}"
    files = [
        (second_path, 1, timestamp_at(0)),
        (first_path, batch_bytes - 1, timestamp_at(0)),
        *listed("datas/x"),
    ]
    files += [
        ("datas/b", 2 * batch_bytes, timestamp_at(1)),
        ("datas/a", 0, timestamp_at(2)),
    ]
    assert_same_rows(
        report(
            "plan_pending_batches",
            store_objects=files,
            ledger_texts=[(0, "error", "datas/x")],
        ),
        [
            (first_path, batch_bytes - 1, 0, 0),
            (second_path, 1, batch_bytes - 1, 0),
            ("datas/b", 2 * batch_bytes, batch_bytes, 1),
            ("datas/a", 0, 3 * batch_bytes, 3),
        ],
    )


def test_landing_number_gaps_start_at_zero_and_ignore_zero_padded_numbers(report):
    files = listed(*(f"datas/data_{n}.csv" for n in ("1", "2", "04", "10")))
    ledgers = [
        (0, "error", "datas/data_3.csv;datas/data_11.csv"),
        (1, "processed", "datas/data_3.csv"),
    ]
    assert_same_rows(
        report("landing_number_gaps", store_objects=files, ledger_texts=ledgers),
        [(0, 0, 1, 0), (3, 9, 7, 1)],
    )


def test_folder_usage_counts_file_in_every_ancestor_folder(report):
    files = listed("a/b/new.csv", "a/b/sent.csv", "a/x.CSV", "top.csv")
    sent_ledger = [(0, "sent", "a/b/sent.csv;a/b/sent.csv")]
    assert_same_rows(
        report("inbox_folder_usage", inbox_files=files, ledger_texts=sent_ledger),
        [("a/", 3, 111, 1, 1), ("a/b/", 2, 11, 1, 1)],
    )


def test_partial_files_are_flagged_as_sent_twice_or_pending_resend(report):
    sent_ledger = [(0, "sent", "a.csv.part;a.csv.part;a.csv;b.csv.part;c.csv.part")]
    assert_same_rows(
        report(
            "resent_partial_files",
            inbox_files=listed("a.csv", "b.csv", "C.csv"),
            ledger_texts=sent_ledger,
        ),
        [("a.csv.part", "a.csv", "sent_twice"), ("b.csv.part", "b.csv", "will_resend")],
    )


def test_landing_names_continue_from_highest_number_in_path_byte_order(report):
    inbox = listed(f"{SMILE}.csv", f"{WIDE_TILDE}.parquet", "a.txt")
    objects = listed("datas/data_9.csv", "datas/data_10.csv")
    assert_same_rows(
        report("assign_landing_names", inbox_files=inbox, store_objects=objects),
        [
            (f"{WIDE_TILDE}.parquet", "datas/data_11.csv"),
            (f"{SMILE}.csv", "datas/data_12.csv"),
        ],
    )
