"""Predict the probability that a landed file fails, from its size and arrival hour."""

import math
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from ledgerflow.functions.times import utc_hour
from ledgerflow.locations import PathLike, resolve_location
from ledgerflow.operators.selection import landed_files, with_ledger_flags
from ledgerflow.session import materialise_checkpoint

_HOURS_PER_DAY = 24
_N_SIZE_BUCKETS = 64
_MODEL_FILE = "log_odds.json"


def label_files(objects: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Label landed files with `failed`: true if the file ever failed, false if processed, null if pending."""
    failed = when(col("is_error"), True).when(col("is_processed"), False)
    flagged_df = with_ledger_flags(landed_files(objects), ledger_entries)
    return flagged_df.select(*objects.columns, failed.alias("failed"))


@dataclass(frozen=True)
class FailureRisk:
    """A logistic regression model, stored as the log-odds contribution of each UTC hour and size bucket."""

    by_hour: list[float]
    by_size: list[float]

    @classmethod
    def learn(cls, files: DataFrame, shrinkage: float = 2.0) -> "FailureRisk":
        """Fit the model on all files with a non-null `failed` label.

        Files with the same hour and size bucket have identical features, so they are pre-aggregated and
        the regression iterates over at most 1,536 weighted rows. Features are cumulative indicators
        ("this hour or later"), so `shrinkage` smooths across adjacent hours and size buckets.
        """
        bucket_counts = materialise_checkpoint(
            files.dropna(subset="failed")
            .groupBy(_modification_hour().alias("hour"), _size_bucket().alias("size"))
            .agg(count("*").alias("n_files"), count_if("failed").alias("n_failed"))
        )
        n_files, n_failed, hours, sizes = (
            bucket_counts.agg(
                F.sum("n_files"),
                F.sum("n_failed"),
                collect_set("hour"),
                collect_set("size"),
            )
            .fillna(0)
            .first()
        )
        thresholds = [("hour", hour) for hour in sorted(hours)[1:]]
        thresholds += [("size", size) for size in sorted(sizes)[1:]]
        if not thresholds or n_failed in (0, n_files):
            prior_log_odds = math.log((n_failed + 1) / (n_files - n_failed + 1))
            return cls([prior_log_odds] * _HOURS_PER_DAY, [0.0] * _N_SIZE_BUCKETS)

        features = array(
            *(col(name) >= threshold for name, threshold in thresholds)
        ).cast("array<double>")
        training_df = bucket_counts.withColumns(
            {
                "features": array_to_vector(features),
                "label": col("n_failed") / col("n_files"),
            }
        )
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="n_files",
            regParam=shrinkage / n_failed,
            tol=1e-4,
        ).fit(training_df)
        coefficients = dict(zip(thresholds, model.coefficients.toArray().tolist()))
        by_hour = accumulate(
            coefficients.get(("hour", hour), 0.0) for hour in range(_HOURS_PER_DAY)
        )
        by_size = accumulate(
            coefficients.get(("size", size), 0.0) for size in range(_N_SIZE_BUCKETS)
        )
        return cls([model.intercept + log_odds for log_odds in by_hour], list(by_size))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: PathLike) -> "FailureRisk":
        """Load a model written by `save`."""
        return cls(**(resolve_location(spark, model_dir) / _MODEL_FILE).read_json())

    def save(self, spark: SparkSession, model_dir: PathLike) -> None:
        """Save the model to `model_dir`, overwriting any existing model."""
        resolve_location(spark, model_dir).write_json(_MODEL_FILE, asdict(self))

    def score(self, files: DataFrame) -> DataFrame:
        """Add `risk`, each file's predicted failure probability from 0 to 1."""
        log_odds = (
            lit(self.by_hour)[_modification_hour()] + lit(self.by_size)[_size_bucket()]
        )
        return files.withColumn("risk", 1 / (1 + exp(-log_odds)))


def _modification_hour() -> Column:
    return utc_hour("modification_time")


def _size_bucket() -> Column:
    """Bucket files by the bit length of their size, so that empty files get their own bucket."""
    bit_length = floor(log2(greatest("length", lit(0.5)))) + 1
    return least(bit_length, lit(_N_SIZE_BUCKETS - 1)).cast("int")
