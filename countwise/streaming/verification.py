"""A streaming job that reconciles external predictions with ground truth as either arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.consistency import reconcile
from countwise.operators.records import parse_vectors
from countwise.sources.scratch import materialize
from countwise.sources.versioned_table import VersionedTable
from countwise.streaming.arrivals import LineStreamSource, start

VERDICT_SCHEMA = (
    "attributes string, n_true bigint, n_predicted bigint, consistent boolean"
)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def verdicts(spark: SparkSession, output: str) -> VersionedTable:
    """Open the output table of :func:`start_verifying`, one row per distinct feature vector."""
    return VersionedTable(spark, f"{output}/verdicts", VERDICT_SCHEMA, ["attributes"])


def start_verifying(
    spark: SparkSession,
    truth: LineStreamSource,
    predicted: LineStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the reconciliation result for each feature vector that a micro-batch updates.

    The state store holds two counts and the min and max label per vector, so the cost of a
    micro-batch depends on its size, not on the history. State never expires, so it is kept in
    RocksDB, where it need not fit in memory, unless the session configures a state store provider.
    """
    reconciled_df = reconcile(
        parse_vectors(truth.stream(spark)), parse_vectors(predicted.stream(spark))
    )
    results_table = verdicts(spark, output)

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        # State is committed only when the batch is evaluated, so materialize replayed batches too.
        results_table.upsert(materialize(batch_df), tag)

    if spark.conf.get(STATE_STORE_SETTING, None):
        return start(reconciled_df, upsert_batch, output, interval)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        return start(reconciled_df, upsert_batch, output, interval)
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
