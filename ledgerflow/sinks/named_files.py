"""Writes text files with exact names: Spark writes staging files, and a second job renames them.

Unless `replace` is set, an existing file of the expected length is treated as the output of an earlier
attempt, and a length mismatch raises an error. All writers return the files' `path` and `length`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    sort_array,
    struct,
)

from ledgerflow.functions.csv_text import record_to_line
from ledgerflow.locations import Location, PathLike, resolve_location
from ledgerflow.session import materialise_checkpoint
from ledgerflow.sources.listing import list_files, repartition_file_tasks


def write_lines(
    lines: DataFrame,
    destination: PathLike,
    replace: bool = False,
    path_map: DataFrame | None = None,
) -> DataFrame:
    """Write one file per `path`, with each `line` ordered by `position`. One task sorts each file.

    `path_map` optionally maps each `path` to a `target` name and avoids a pass to find distinct paths.
    """
    lines_by_file = lines.repartition("path").withColumn("fragment", lit(0))
    return write_fragments(lines_by_file, destination, replace, path_map)


def write_records(
    records: DataFrame, destination: PathLike, replace: bool = False
) -> DataFrame:
    """Write one file per `path`, with one line per `record`, ordered by `record_no`.

    `opens_file` marks the first record of each file. Every record round-trips unchanged.
    """
    line = record_to_line(col("record"), col("opens_file"))
    lines = records.select(
        "path", col("record_no").alias("position"), line.alias("line")
    )
    return write_lines(lines, destination, replace)


def write_fragments(
    lines: DataFrame,
    destination: PathLike,
    replace: bool = False,
    path_map: DataFrame | None = None,
) -> DataFrame:
    """Write files like `write_lines`, but support any file size and avoid shuffling the lines.

    Fragments are concatenated in `fragment` order, and all lines of a fragment must be in one partition.
    The only single-task step is concatenating the bytes of a file that has multiple fragments.
    """
    spark = lines.sparkSession
    destination = resolve_location(lines.sparkSession, destination)
    sorted_lines = lines.withColumn("draft", concat_ws("_", md5("path"), "fragment"))
    sorted_lines = sorted_lines.sortWithinPartitions("draft", "position").select(
        "draft", "line"
    )
    path_map = (
        lines.select("path", col("path").alias("target")).distinct()
        if path_map is None
        else path_map
    )
    targets = path_map.select("target", md5("path").alias("digest"))

    digest, fragment = (
        regexp_extract("path", r"\Adraft=(\w{32})_(-?\d+)/part-", group)
        for group in (1, 2)
    )
    part = struct(
        fragment.try_cast("long").alias("fragment"), whole_file_range().alias("range")
    )
    with destination.drafts() as staging:
        sorted_lines.write.mode("append").partitionBy("draft").text(
            staging.uri, compression="none", lineSep="\n"
        )
        parts_by_file = list_files(spark, staging, spread_levels=1).groupBy(
            digest.alias("digest")
        )
        ranges = sort_array(collect_list(part))["range"]
        files = parts_by_file.agg(ranges.alias("ranges")).join(targets, "digest")
        files = materialise_checkpoint(repartition_file_tasks(files, "target"))
        return assemble_files(
            files, staging, destination, may_move=True, replace=replace
        )


def assemble_files(
    files: DataFrame,
    source: Location,
    destination: Location,
    may_move: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write each `target` by concatenating its `ranges`: bytes `start` to `stop` of a `path` under `source`.

    With `may_move`, each range must cover a whole staging file, and single-range targets are moved
    into place instead of copied.
    """
    assemble = partial(_assemble, source, destination, may_move, replace)
    return materialise_checkpoint(
        files.select("target", "ranges").mapInArrow(
            assemble, "path string, length long"
        )
    )


def whole_file_range() -> Column:
    """Build the byte range covering the listed `length` of the file at `path`."""
    return struct("path", lit(0).alias("start"), col("length").alias("stop"))


def _assemble(
    source: Location,
    destination: Location,
    may_move: bool,
    replace: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = []
        for name, ranges in zip(*batch.to_pydict().values()):
            target = destination / name
            first_part = source / ranges[0]["path"]
            lengths.append(sum(part["stop"] - part["start"] for part in ranges))
            # A missing staging file means an earlier task attempt already moved it into place.
            if target.exists() and not (replace and first_part.exists()):
                if target.length() != lengths[-1]:
                    raise FileExistsError(
                        f"{target.uri} exists already, with other content"
                    )
            elif may_move and len(ranges) == 1:
                first_part.move_to(target)
            else:
                contents = (
                    (source / part["path"]).read_range(part["start"], part["stop"])
                    for part in ranges
                )
                destination.write(name, chain.from_iterable(contents))
        yield pa.record_batch(
            {"path": batch["target"], "length": pa.array(lengths, pa.int64())}
        )
