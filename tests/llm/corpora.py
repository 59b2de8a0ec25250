"""Small synthetic corpora and shared test helpers."""

import random
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row key digest owner count node root leader repeat copies spans cut words line document measures "
    "site span trip a.b `quoted`"
).split()


def make_random_text(seed: object, n_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and long texts; null, extreme and duplicate ids; and duplicate rows."""
    duplicate_text = make_random_text("twice", 90)
    null_id_text = make_random_text("nameless", 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, "naïve\u00a0日本語 🙂\u2028\x00\x1c end"),
        (9005, make_random_text("long", 70_000)),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, make_random_text("same id", 90)),
        (None, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), "x"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any columns in `extra_schema` and all `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_checked_rows(
    output_df: DataFrame, input_rows: Sequence[Sequence]
) -> list[dict]:
    """Collect the output, asserting that each input row appears exactly once with its columns unchanged."""
    rows = output_df.toArrow().to_pylist()
    assert len(set(output_df.columns)) == len(output_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    n_input_columns = output_df.columns.index(CONFLICTING_COLUMNS[0])
    assert Counter(tuple(row.values())[:n_input_columns] for row in rows) == Counter(
        map(tuple, input_rows)
    )
    return rows


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
