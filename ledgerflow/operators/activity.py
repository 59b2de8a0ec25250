"""File history, run and latency metrics derived from the activity log.

*Outcomes* are log entries with a PROCESSED or ERROR message, with columns `ts`, `path` and `status`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ledgerflow.functions import times
from ledgerflow.functions.log_text import parse_log_line
from ledgerflow.functions.numbers import integer_divide
from ledgerflow.operators.ordering import (
    get_values_at_ranks,
    with_preceding_maxima,
    with_preceding_sums,
)
from ledgerflow.operators.projection import with_columns_evaluated_once
from ledgerflow.operators.selection import landed_files
from ledgerflow.operators.skew import join_null_safe, broadcast_if_small
from ledgerflow.schemas import ERROR, PROCESSED
from ledgerflow.session import materialise_checkpoint

# Minimum idle time between two processing runs.
RUN_GAP_SECONDS = 60


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `ts`, `filename` and `message`; all are null for malformed lines."""
    fields = parse_log_line(col("line_text"))
    is_valid = isnotnull("ts") & (col("filename") != "") & (col("message") != "")
    validated_fields = {name: when(is_valid, col(name)) for name in fields}
    return with_columns_evaluated_once(lines, **fields).withColumns(validated_fields)


def extract_log_outcomes(lines: DataFrame) -> DataFrame:
    """Extract outcomes from log lines, preserving all columns except `line_text`."""
    entries = parse_log(lines).where(col("message").isin(PROCESSED, ERROR))
    return entries.withColumnsRenamed({"filename": "path", "message": "status"}).drop(
        "line_text"
    )


def summarise_file_histories(outcomes: DataFrame) -> DataFrame:
    """Return each file's latest outcome and its outcome counts.

    The latest outcome is chosen by `line_no` rather than timestamp, as clocks can be set back.
    """
    is_error = col("status") == ERROR
    return outcomes.groupBy("path").agg(
        when(max_by(is_error, "line_no"), ERROR).otherwise(PROCESSED).alias("status"),
        max_by("ts", "line_no").alias("status_ts"),
        F.min("ts").alias("first_ts"),
        count("*").alias("n_outcomes"),
        count_if(is_error).alias("n_errors"),
    )


def compute_handling_times(objects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return `length`, `landed_at` and `done_at` for each landed file.

    `done_at` is the time of the first outcome at or after landing, or null if there is none.
    """
    landings = landed_files(objects).select(
        "path",
        "length",
        times.truncate_to_second("modification_time").alias("landed_at"),
    )
    # An endlessly retried file is a hot key, and an outer join could not split its skewed partition.
    matched = join_null_safe(
        outcomes.select("path", "ts"), broadcast_if_small(landings), ["path"]
    )
    since_landing = matched.where(col("ts") >= col("landed_at"))
    all_files = since_landing.unionByName(landings, allowMissingColumns=True)
    return all_files.groupBy(*landings.columns).agg(F.min("ts").alias("done_at"))


def compute_daily_latency(handling_times: DataFrame) -> DataFrame:
    """Aggregate `compute_handling_times` output into latency per landing day, with exact percentiles."""
    latencies = materialise_checkpoint(
        handling_times.select(
            times.utc_date("landed_at").alias("landing_day"),
            times.seconds_between("landed_at", "done_at").alias("wait"),
        )
    )
    ranks = {
        name: integer_divide(col("group_rows") * percent + 99, 100) - 1
        for name, percent in {"median_wait_s": 50, "p95_wait_s": 95}.items()
    }
    daily_stats = latencies.groupBy("landing_day").agg(
        count("*").alias("n_files"),
        count("wait").alias("n_done"),
        avg("wait").alias("mean_wait_s"),
        F.max("wait").alias("max_wait_s"),
    )
    percentiles = get_values_at_ranks(latencies, ["landing_day"], "wait", ranks)
    return daily_stats.join(percentiles, "landing_day", "left").select(
        "landing_day", "n_files", "n_done", "mean_wait_s", *ranks, "max_wait_s"
    )


def compute_hourly_backlog(handling_times: DataFrame) -> DataFrame:
    """Return the file and byte backlog at the end of each hour in which a file landed or finished."""
    event_time_by_delta = create_map(lit(1), "landed_at", lit(-1), "done_at")
    events = handling_times.select(
        "length", explode(event_time_by_delta).alias("step", "time")
    ).dropna()
    hourly_deltas = events.groupBy(
        times.period_number("time", times.SECONDS_PER_HOUR).alias("hour")
    ).agg(
        count_if(col("step") > 0).alias("n_landed"),
        count_if(col("step") < 0).alias("n_done"),
        F.sum("step").alias("files"),
        F.sum(col("step") * col("length")).alias("bytes"),
    )
    running_totals = with_preceding_sums(
        hourly_deltas, ["hour"], files_before=col("files"), bytes_before=col("bytes")
    )
    return running_totals.select(
        timestamp_seconds(col("hour") * times.SECONDS_PER_HOUR).alias("hour_start"),
        "n_landed",
        "n_done",
        (col("files_before") + col("files")).alias("backlog_files"),
        (col("bytes_before") + col("bytes")).alias("backlog_bytes"),
    )


def processing_runs(
    outcomes: DataFrame, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Sessionize outcomes into runs, starting a new run after a gap of at least `gap_seconds`.

    Outcomes in the same time bucket (`slot`) of that length always share a run, so only the buckets
    need sorting. Their number is bounded by the time span rather than the size of the log.
    """
    epoch_seconds = unix_seconds("ts")
    file_slots = materialise_checkpoint(
        outcomes.groupBy(
            times.period_number("ts", gap_seconds).alias("slot"), "path"
        ).agg(
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            count("*").alias("n_outcomes"),
            count_if(col("status") == ERROR).alias("n_errors"),
        )
    )
    runs = join_null_safe(
        file_slots, _assign_slots_to_runs(file_slots, gap_seconds), ["slot"]
    ).groupBy("run")
    return runs.agg(
        timestamp_seconds("run").alias("run_start"),
        timestamp_seconds(F.max("last")).alias("run_end"),
        F.sum("n_outcomes").alias("n_outcomes"),
        F.sum("n_errors").alias("n_errors"),
        count_distinct("path").alias("n_files"),
        F.max("idle").alias("idle_before_s"),
    ).drop("run")


def _assign_slots_to_runs(file_slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Map each `slot` to its `run`, identified by the run's start time in epoch seconds.

    Slots that start a run also get the `idle` time since the previous run.
    """
    slots = file_slots.groupBy("slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    # Only the immediately preceding slot can fall within the gap threshold.
    previous_slots = slots.select(
        (col("slot") + 1).alias("slot"), col("last").alias("just_before")
    )
    continues_run = col("first") - col("just_before") < gap_seconds
    with_run_starts = slots.join(previous_slots, "slot", "left").withColumn(
        "start", when(continues_run, None).otherwise(col("first"))
    )
    ordered = with_preceding_maxima(
        with_run_starts, ["slot"], last_start=col("start"), last_end=col("last")
    )
    return ordered.select(
        "slot",
        coalesce("start", "last_start").alias("run"),
        (col("start") - col("last_end")).alias("idle"),
    )
