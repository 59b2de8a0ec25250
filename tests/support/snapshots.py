"""Builders for small test snapshots. All names, amounts and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.schemas import STANDARD_HEADER, TRANSACTION_COLUMNS
from ledgerflow.sources.snapshot import TABLES

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
BOM = "\ufeff"

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Acme",
    "ACME",
    " acme ",
    "Acme,  Inc.",
    "Acme, Inc.",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "ends\r",
    "both\r\nends",
    "#hash",
    "nul\x00byte",
    "\x00",
    '"\x00,',
    "no\uffffcharacter",
    "Caf\u00e9",
    "Cafe\u0301",
    "\u0130stanbul",
    "i\u0307stanbul",
    "ΟΔΟΣ",
    "οδος",
    "\uff5e wide",
    "\U0001f600 face",
    BOM + "marked",
    "account_sender_name",
    "long " * 3000,
]
AMOUNTS = [None, 0.0, -0.0, 1.005, -2.675, 1e-9, 400000.0, 400000.01, 1e15]
FILE_NAMES = [
    "a b.csv",
    "a+b.csv",
    "a;b.csv",
    "a%20b.csv",
    "x[1].csv",
    "{x,y}*?.csv",
    "back\\slash.csv",
    "#1.csv",
    "12:30.csv",
    "relevé.csv",
    "_hidden.csv",
    ".hidden.csv",
    "_folder/x.csv",
    "k=v/x.csv",
    "x.csv.csv",
    "x.csv.part",
    "x.CSV",
    "x.csv.gz",
    "x.csv ",
    "new\nline.csv",
    "\U0001f600.csv",
    "\uff5e.csv",
]
HEADERS = [
    ",".join(f'"{name}"' for name in TRANSACTION_COLUMNS),
    STANDARD_HEADER.upper(),
    STANDARD_HEADER + ",",
    STANDARD_HEADER + ",memo",
    STANDARD_HEADER.replace(",", ";"),
    STANDARD_HEADER.replace("memo", 'me"m"o'),
    STANDARD_HEADER.replace("memo", "AMOUNT"),
    ",".join(reversed(TRANSACTION_COLUMNS)),
    " " + STANDARD_HEADER,
    BOM + BOM + STANDARD_HEADER,
]
GOOD_RECORDS = [
    ",,,,,,",
    '"","","","","","",""',
    '+007," Acme ",-1.50E+2,"a,""b""",NULL,2024-02-29 23:59:59,back\\',
    "-9223372036854775808,NA,1e-400, ,NA,1969-12-31 23:59:59,tab\t",
    '"1","""","2","\r", ,"2024-03-10 02:30:00",inner\rreturn',
    "2,Acme,3,b,c,1582-10-10 00:00:00,two returns\r\r",
    "3,Acme,4,b,c,," + '"' + 'long, ""quoted"" ' * 4000 + '"',
]
BAD_RECORDS = [
    STANDARD_HEADER,
    "\t",
    "1,a,2,b,c,",
    "1,a,2,b,c,,m,extra",
    '1,a"b"c,2,b,c,,m',
    '1,"a" ,2,b,c,,m',
    BOM + "1,a,2,b,c,,m",
    BOM,
    *(f"{text},a,2,b,c,,m" for text in ("9223372036854775808", "1.0", " 1", "١", "+")),
    *(
        f"1,a,{text},b,c,,m"
        for text in (
            "NaN",
            "Infinity",
            "1e999",
            ".5",
            "5.",
            "1d",
            "0x10",
            "1e-99999999999999999999",
        )
    ),
    *(
        f"1,a,2,b,c,{text},m"
        for text in (
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01T00:00:00",
            "2024-1-1",
        )
    ),
]


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as a snapshot; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    """Write a snapshot of edge-case values that commonly break readers, writers and joins."""
    rng = random.Random(seed)
    landed_paths = [f"datas/{name}" for name in FILE_NAMES] + [
        f"datas/data_{n}.csv" for n in range(30)
    ]
    inbox_paths = [f"in/{name}" for name in FILE_NAMES] + [
        f"in/deep/er/{n}.csv" for n in range(20)
    ]
    parquet_paths = [
        "in/a.parquet",
        "in/_b [1].parquet",
        "c.parquet",
        "in/d.parquet.tmp",
    ]
    object_paths = [
        *landed_paths,
        *(f"datas/data_{n}.csv" for n in (33, 40, 10**17, 10**18, "041")),
    ]
    object_paths += [
        "datas/a :: b",
        "Datas/data_50.csv",
        "results/result.csv",
        "results/x/.part-0.crc",
    ]
    tables = {
        "txn_rows": _generate_transactions(rng, landed_paths),
        "landed_lines": _generate_file_lines(
            rng, [*landed_paths, "elsewhere/x.csv"], ['1,a,2,b,c,,"m', 'm"']
        ),
        "inbox_lines": _generate_file_lines(
            rng, inbox_paths, ['1,a,2,b,c,,"x\n\n \r\ny"', '"\n",a\r']
        ),
        "inbox_parquet_rows": [
            (row[7], *row[:7]) for row in _generate_transactions(rng, parquet_paths)
        ],
        "inbox_files": _generate_listing(
            rng, [*inbox_paths, *parquet_paths, "in/x.csv", "in//x/", "/root.csv"]
        ),
        "store_objects": _generate_listing(rng, object_paths),
        "ledger_texts": _generate_ledgers(
            rng, [*inbox_paths, *parquet_paths], [*landed_paths, "datas/data_35.csv"]
        ),
        "old_results": _generate_previous_results(rng),
    }
    tables["log_lines"] = _generate_log_lines(rng, tables["store_objects"])
    return write_snapshot(folder, **tables)


def _generate_timestamp(rng: random.Random, days: float = 90) -> datetime:
    return START + timedelta(days=rng.uniform(0, days))


def _generate_transactions(rng: random.Random, paths: list[str]) -> list[tuple]:
    payments = [(rng.choice(NAMES), rng.choice(AMOUNTS[:-1])) for _ in range(60)]
    payments += [
        (rng.choice(NAMES), round(rng.lognormvariate(3, 2), 2)) for _ in range(900)
    ]
    payments += [("constant", 0.1)] * 30 + [("steady", 1e9 + n % 3) for n in range(30)]
    payments += [
        ("nothing", None),
        ("cancels", 0.1),
        ("cancels", 0.2),
        ("cancels", -0.3),
    ]
    payments += [
        ("nan", math.nan),
        ("nan", 1.0),
        ("inf", math.inf),
        ("huge", AMOUNTS[-1]),
    ]
    payments += [("both", math.inf), ("both", -math.inf), ("both", 2.0), ("huge", 1.0)]
    landed_at = {path: _generate_timestamp(rng) for path in paths}
    rows = []
    for sender, amount in payments:
        path = rng.choice(paths)
        txn_id = None if rng.random() < 0.2 else rng.randrange(20_000) - 2**63
        booked_at = rng.choice(
            [None, START.replace(year=1969, microsecond=5)]
            + [_generate_timestamp(rng)] * 9
        )
        texts = [rng.choice(NAMES[:-1]) for _ in range(3)]
        rows.append(
            (
                txn_id,
                sender,
                amount,
                *texts[:2],
                booked_at,
                texts[2],
                path,
                landed_at[path],
            )
        )
    resent_rows = [
        (*row[:7], paths[0], landed_at[paths[0]]) for row in rng.sample(rows, 8)
    ]
    return rows + rng.sample(rows, 50) + rows[-8:] + resent_rows


def _generate_file_lines(
    rng: random.Random, paths: list[str], edge_case_lines: list[str]
) -> list[tuple]:
    def make_records(count: int) -> list[str]:
        return [
            f"{n},s{n % 7},{n}.25,r,FR,{_generate_timestamp(rng, 4):%Y-%m-%d %H:%M:%S},m"
            for n in range(count)
        ]

    duplicate_file = [STANDARD_HEADER, *make_records(3)]
    files = [
        [STANDARD_HEADER, *GOOD_RECORDS],
        [BOM + STANDARD_HEADER + "\r", *GOOD_RECORDS, *BAD_RECORDS],
        [STANDARD_HEADER, *edge_case_lines],
        [
            STANDARD_HEADER,
            *make_records(1500),
            *edge_case_lines,
            *GOOD_RECORDS,
            "",
            *make_records(1491),
        ],
        ["", BOM + STANDARD_HEADER, *make_records(3000)],
        [BOM + " ", "\r", STANDARD_HEADER, *make_records(2)],
        [STANDARD_HEADER],
        [STANDARD_HEADER.upper()],
        ["", "  "],
        ["amount,Account_Sender_Name", "1,a", ",", "2.5,a"],
        duplicate_file,
        [
            BOM + duplicate_file[0],
            "",
            *(record + "\r" for record in duplicate_file[1:]),
        ],
        [duplicate_file[0], *reversed(duplicate_file[1:])],
        *([header, *make_records(2)] for header in HEADERS),
    ]
    while len(files) < len(paths):
        malformed_records = [rng.choice(BAD_RECORDS)] if rng.random() < 0.3 else []
        files.append(
            [STANDARD_HEADER, *make_records(rng.randrange(1, 9)), *malformed_records]
        )
    rng.shuffle(files)
    lines = [
        (path, 3 * n - 5, line)
        for path, file in zip(paths, files)
        for n, line in enumerate(file)
    ]
    return rng.sample(lines, len(lines))


def _generate_listing(rng: random.Random, paths: list[str]) -> list[tuple]:
    file_sizes = [0, 1, 5_000_000, 1_048_576_000, 1_048_576_001, 2**55]
    return [
        (path, rng.choice(file_sizes), rng.choice([START, _generate_timestamp(rng)]))
        for path in paths
    ]


def _generate_ledgers(
    rng: random.Random, inbox_paths: list[str], landed_paths: list[str]
) -> list[tuple]:
    ledgers = [
        (
            "sent",
            ";".join(rng.sample(inbox_paths, 8))
            + ";in/x.csv.part;y.csv.part;y.csv;z.csv.part",
        ),
        ("processed", ";".join(rng.choices(landed_paths, k=12))),
        ("processed", f"; ;{landed_paths[0]} ;{landed_paths[1]}\n;;"),
        ("error", ";".join([*rng.choices(landed_paths, k=25), landed_paths[-1]])),
        ("error", ""),
    ]
    return [(index, *ledger) for index, ledger in enumerate(ledgers)]


def _generate_log_lines(rng: random.Random, store_objects: list[tuple]) -> list[tuple]:
    lines = [
        "",
        " ",
        "2024-02-30 00:00:00 (utc) :: datas/data_1.csv :: ERROR",
        "2024-03-01 00:00:60 (utc) :: datas/data_1.csv :: ERROR",
        "2024-03-01 00:00:00 (utc) ::  :: ERROR",
        "2024-03-01 00:00:00 (utc) :: ERROR",
        "2024-03-01 00:00:00 (utc) :: :: ERROR",
        "2024-03-01 00:00:00 (utc) :: a :: ERROR :: ",
        "2024-03-01 00:00:00 (utc) :: a :: :: ERROR",
        "2024-03-10 02:30:00 (utc) ::  a  ::  any thing ",
        "1969-12-31 23:59:30 (utc) :: early :: PROCESSED",
    ]
    for path, _, modified_at in rng.choices(store_objects, k=120):
        logged_at = modified_at + timedelta(
            seconds=rng.choice([-1, 0, 59, 60, 119, 900, 901, 90_000])
        )
        status = rng.choice(["PROCESSED", "PROCESSED", "ERROR", "error"])
        lines.append(
            f"{logged_at:%Y-%m-%d %H:%M:%S} (utc) :: {' '.join(path.splitlines())} :: {status}"
        )
    return [(2 * index, line) for index, line in enumerate(lines + lines[-5:])]


def _generate_previous_results(rng: random.Random) -> list[tuple]:
    rows = [
        (0, "nan", math.nan, math.nan, math.nan, 12),
        (0, "inf", math.inf, None, math.inf, 1),
    ]
    rows += [(0, "cancels", 0.0, 1.0, 1e-9, 20), (0, "gone", None, None, None, 3)]
    rows += [
        (batch, "steady", 1e9 + batch, 0.5, 8 * (1e9 + batch), 8) for batch in range(3)
    ]
    for batch in range(3):
        for name in rng.sample(NAMES, 20):
            count = rng.choice([-1, 0, 1, 2, 30])
            mean = rng.uniform(-50, 200)
            stddev = rng.choice([None, rng.uniform(0, 30)])
            rows.append((batch, name, mean, stddev, mean * count, count))
    return rows
