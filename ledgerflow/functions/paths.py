"""Column expressions for relative file paths. Files are identified by path, so all matching is exact."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

# Inbox files are ingested if their name ends in one of these suffixes.
ACCEPTED_SUFFIXES = (".csv", ".csv.part", ".parquet")
PARQUET_SUFFIX = ".parquet"

# Folders of a store that hold the landed files and the published results.
LANDING_FOLDER = "datas"
RESULTS_FOLDER = "results"

_LANDING_PATH_PATTERN = rf"\A{LANDING_FOLDER}/data_(0|[1-9][0-9]{{0,17}})\.csv\z"


def has_suffix(path: Column, suffixes: Sequence[str] = ACCEPTED_SUFFIXES) -> Column:
    """Check whether the path ends in any of the suffixes (case-sensitive)."""
    return reduce(or_, (path.endswith(suffix) for suffix in suffixes), lit(False))


def is_landed(path: Column) -> Column:
    """Check whether the path is under the landing folder, at any depth."""
    return path.startswith(f"{LANDING_FOLDER}/")


def landing_path(landing_number: Column) -> Column:
    """Build the storage path for the file with the given landing number."""
    return concat(
        lit(f"{LANDING_FOLDER}/data_"), landing_number.cast("string"), lit(".csv")
    )


def parse_landing_number(path: Column) -> Column:
    """Extract the number from a `landing_path`; return null for any other format, such as leading zeros."""
    return when(
        path.rlike(_LANDING_PATH_PATTERN),
        regexp_extract(path, _LANDING_PATH_PATTERN, 1).cast("long"),
    )


def part_path(path: Column, part_number: Column) -> Column:
    """Build `<stem>_part_<k>.csv`, where the stem is the path without a trailing `.csv`."""
    stem = when(path.endswith(".csv"), left(path, length(path) - 4)).otherwise(path)
    return concat(stem, lit("_part_"), part_number.cast("string"), lit(".csv"))


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def ancestor_folders(path: Column) -> Column:
    """Return every prefix of the path that ends in a slash, or null if it has none."""
    segments = split(path, "/")
    depths = when(size(segments) > 1, sequence(lit(1), size(segments) - 1))
    return transform(
        depths,
        lambda depth: concat(array_join(F.slice(segments, 1, depth), "/"), lit("/")),
    )


def relative_path(uri: Column, root_depth: int) -> Column:
    """Convert a URI from a Spark scan to a decoded path, dropping the first `root_depth` folders."""
    encoded = regexp_replace(
        uri, rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{root_depth}}}/", ""
    )
    # Escape plus signs, because `url_decode` uses form encoding and would turn them into spaces.
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(encoded)
