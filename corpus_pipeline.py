"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written as Parquet and read back, so executor loss never recomputes an earlier stage.
All stages except the last preserve their input columns.

Null text is treated as empty, null ids sort last, extra columns pass through, and empty input gives
empty output. The first stage keeps or drops duplicate rows together; the second deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession

from countwise.llm import decontamination, exact_dedup, mixing, simhash
from countwise.llm.queries import fit_toxicity, read_table
from countwise.sources.scratch import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labeled data in ``sf_dir``."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle."""
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs, temperature=2.0))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the mix, persisted in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTables()
    for _, stage in PIPELINE_STAGES:
        docs = scratch_tables.write(stage(spark, docs, sf_dir))
        scratch_tables.keep_only(docs)
    return docs
