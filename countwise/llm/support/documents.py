"""Shared helpers for document columns, row keys and sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def valid_text(col_name: str = "text") -> Column:
    """Sanitize a text column for decoding in Python: null becomes empty, invalid UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate ids.

    Only rows with the same id and text share a key. Keys sort by id, with null ids last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        doc_id(),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` ids from ``labels``.

    Ids are sampled by hash, and the limit keeps them small enough to broadcast. Null ids and null
    labels are dropped. If an id has several labels, the highest is used.
    """
    valid_labels = labels.select(
        doc_id(), F.col("label").cast("int").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    joined = docs.select(doc_id(), "text").join(F.broadcast(sampled_labels), "doc_id")
    return joined.select("doc_id", valid_text().alias("text"), "label")


def hash_to_uniform(hash_col: Column) -> Column:
    """Map the top 52 bits of a 64-bit hash to a uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / float(2**52)
