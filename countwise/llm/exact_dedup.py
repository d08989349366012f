"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned by sampled splitters. Spark's external sort makes duplicates
adjacent, and each text is compared in full with the previous one. Equality never relies on a hash.

A splitter may fall inside a duplicate group, which spreads a very large group across ranges to
avoid skew. Only the runs on a range boundary (at most two per range) are compared across ranges.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space; null is treated as empty. The row with the smallest ``doc_id`` is kept, with null IDs ordered
last. Identical rows are reduced to one. Other columns are ignored, and empty input produces an
empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.support.documents import doc_id
from countwise.llm.support.ranges import constant_array, range_index, sample_splitters
from countwise.llm.support.skew import get_shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Length of the text prefix stored in a splitter. Texts with the same prefix are ordered by hash.
SPLITTER_BYTES = 32


def mark_exact_copies(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` identifies the row kept for the group; ``text_sha256`` hashes the normalised text.
    ``n_ranges`` defaults to the number of shuffle partitions and does not affect the result.
    """
    run_window = Window.partitionBy("range", "run")
    runs_df = _mark_duplicate_runs(_assign_ranges(docs, n_ranges)).select(
        *("range", "run", "doc_id", "opens_run", "on_splitter"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("opens_run") & F.col("on_splitter"), F.col("content")).alias(
            "content"
        ),
    )
    runs_df = runs_df.withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "size": F.count("*").over(run_window),
        }
    )
    group_window = Window.partitionBy("content")
    split_groups_df = runs_df.filter(F.col("content").isNotNull()).select(
        *("range", "run"),
        F.min("doc_id").over(group_window).alias("group_id"),
        F.sum("size").over(group_window).alias("group_size"),
        _is_first_in_group().alias("opens_group"),
    )
    # Both sides of this join read the same columns, so they share one shuffle of the texts.
    is_split = F.col("on_splitter")
    return runs_df.join(F.broadcast(split_groups_df), ["range", "run"], "left").select(
        "doc_id",
        F.when(is_split, F.col("group_id")).otherwise(F.col("run_id")).alias("keep_id"),
        F.when(is_split, F.col("group_size"))
        .otherwise(F.col("size"))
        .alias("group_size"),
        (F.col("opens_run") & (~is_split | F.col("opens_group"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Drop exact duplicates, carrying all columns through the sort to avoid a join."""
    # Normalising again after the shuffle is cheaper than shuffling each text twice.
    partitioned_df = _assign_ranges(docs, n_ranges).withColumn(
        "content", _normalise_text("row.text")
    )
    run_starts_df = _mark_duplicate_runs(partitioned_df).filter("opens_run")
    boundary_df = run_starts_df.filter("on_splitter").withColumn(
        "opens_group", _is_first_in_group()
    )
    interior_df = run_starts_df.filter(~F.col("on_splitter")).select("row")
    return interior_df.union(boundary_df.filter("opens_group").select("row")).select(
        "row.*"
    )


def _assign_ranges(docs: DataFrame, n_ranges: int | None) -> DataFrame:
    """Range-partition each ``row``, adding ``content``, ``range`` and an ``on_splitter`` flag."""

    def build_partition_key(text_key: Column) -> Column:
        return F.concat_ws("/", text_key, F.hex(F.xxhash64(doc_id())))

    n_ranges = n_ranges or get_shuffle_partitions(docs.sparkSession)
    splitters = sample_splitters(
        docs, build_partition_key(_text_key(_normalise_text("text"))), n_ranges
    )
    boundary_keys = constant_array(
        [splitter.split("/")[0] for splitter in splitters], "string"
    )
    lower_bound, upper_bound = (
        F.get(boundary_keys, F.col("range") + offset) for offset in (-1, 0)
    )
    text_key = F.col("text_key")
    return (
        docs.select(
            F.struct("*").alias("row"),
            doc_id(),
            _normalise_text("text").alias("content"),
        )
        .withColumn("text_key", _text_key(F.col("content")))
        .withColumn(
            "range", range_index(build_partition_key(text_key), splitters, "string")
        )
        .withColumn(
            "on_splitter",
            text_key.eqNullSafe(lower_bound) | text_key.eqNullSafe(upper_bound),
        )
        .repartitionById(len(splitters) + 1, "range")
    )


def _mark_duplicate_runs(partitioned_df: DataFrame) -> DataFrame:
    """Number each ``run`` of equal texts in a range and flag its first row with ``opens_run``."""
    content = F.col("content")
    range_window = Window.partitionBy("range").orderBy(
        content, F.asc_nulls_last("doc_id")
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = partitioned_df.withColumn(
        "opens_run", ~content.eqNullSafe(F.lag(content).over(range_window))
    )
    return flagged_df.withColumn("run", F.count_if("opens_run").over(cumulative_window))


def _normalise_text(column_name: str) -> Column:
    text = F.coalesce(F.col(column_name).cast("string"), F.lit(""))
    return F.regexp_replace(text, WHITESPACE_PATTERN, " ").cast("binary")


def _text_key(content: Column) -> Column:
    prefix = F.substring(content, 1, SPLITTER_BYTES)
    return F.concat_ws("-", F.hex(prefix), F.hex(F.xxhash64(content)))


def _is_first_in_group() -> Column:
    """Flag the first row of each duplicate group, given its run starts from all ranges."""
    group_window = Window.partitionBy("content").orderBy(
        F.asc_nulls_last("doc_id"), "range"
    )
    return F.row_number().over(group_window) == 1
