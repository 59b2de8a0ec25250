"""CSV format and readers for published results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.functions.paths import RESULTS_FOLDER
from ledgerflow.locations import Location, PathLike, resolve_location
from ledgerflow.schemas import SUMMARY
from ledgerflow.session import create_empty_dataframe

SUMMARY_NAME = "result"

# RFC 4180 quoting, preserving whitespace, line breaks and fractional seconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Null marker for single-column results, where the usual empty field would be a blank line that readers skip.
LONE_NULL = r"\N"


def get_result_folder(store_root: Location, name: str) -> Location:
    """Return the `results/<name>.csv` folder for the named result."""
    if not name or "/" in name:
        raise ValueError(f"{name!r} is not a valid result name")
    return store_root / RESULTS_FOLDER / f"{name}.csv"


def read_result(
    spark: SparkSession,
    store_root: PathLike,
    name: str = SUMMARY_NAME,
    schema: StructType = SUMMARY,
) -> DataFrame:
    """Read the result published under `name`, or return an empty DataFrame if there is none."""
    return read_result_files(
        spark, get_result_folder(resolve_location(spark, store_root), name), schema
    )


def read_result_files(
    spark: SparkSession, folder: PathLike, schema: StructType
) -> DataFrame:
    """Read all result files under a folder.

    Only a missing folder is treated as "no result". A header mismatch or malformed row fails the read,
    since continuing would silently drop history from the totals. Names may contain newlines, so Spark
    reads each file in a single task. Pipeline runs are unaffected because they use the stored totals.
    """
    folder = resolve_location(spark, folder)
    if not folder.exists():
        return create_empty_dataframe(spark, schema)
    return spark.read.options(**CSV_OPTIONS).csv(
        folder.pattern,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        recursiveFileLookup=True,
        # Empty fields already parse as null. A marker that never matches preserves `""` as an empty string.
        nullValue=LONE_NULL if len(schema) == 1 else uuid.uuid4().hex,
    )
