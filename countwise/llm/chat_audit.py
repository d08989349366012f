"""Digests of formatted conversations, used to verify that formatting and masking are lossless."""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countwise.llm.chat import parse_turns, unescape
from countwise.llm.support.batches import Batches

DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
ROWS_PER_BATCH = 4096


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation, using only the default template's output.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so the parts of a split conversation are streamed through the hash in order.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_digest_conversation(parts)}
            for conv_id, parts in conversations
        )
        while batch_rows := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    unsplit_df = formatted_df.where(F.isnull("part"))
    split_df = formatted_df.where(F.isnotnull("part")).repartition("conv_id")
    return unsplit_df.union(
        split_df.sortWithinPartitions("conv_id", "part")
    ).mapInArrow(digest_partition, schema)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        formatted = part["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in filter(itemgetter("loss"), part["spans"]):
            text = unescape(formatted[span["text_start"] : span["text_stop"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
