"""Synthetic documents and DataFrame builders for tests."""

import random
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.sources.tables import create_literal_df

SYLLABLES = "ba be bi bo ku la le mi mo na ne ri ro sa su ta te vi zo ñé".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key range run content count rate draw copy kept score label matches fingerprint _salt "
    "entry weight host path digest payload part said data spans rank shard"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    clashing_cols = dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
    return (
        create_literal_df(spark, rows, schema).withColumns(clashing_cols).repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return null, blank, very long and non-ASCII texts, null IDs, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text(9004, 30_000)),
        (9005, "ÉCOLE\u00a0école \x00 中文 🙂"),
        (None, generate_text(9006, 90)),
        (None, generate_text(9007, 90)),
        (9008, generate_text(9007, 90)),
        (9009, generate_text(9009, 90)),
        (9009, generate_text(9009, 90)),
        (9009, generate_text(9010, 90)),
    ]


def nulls_last(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
