"""Storage for intermediate results that tolerates executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from countwise.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, initializing checkpointing if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table so Spark has accurate size statistics.

    The table persists after the call. Use :class:`ScratchTables` for tables that need cleanup.
    """
    return ScratchTables().write(rows)


class ScratchTables:
    """A job's intermediate tables, deleted on release or when the ``with`` block exits.

    A checkpoint retains Spark's size estimate, which joins would multiply on every iteration
    until query planning stalls. A written table reports its actual size. Only directories created
    by this instance are ever deleted.
    """

    def __init__(self) -> None:
        self._written: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *_: object) -> None:
        self.keep_only()

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet, clean up its shuffle files, and return the reloaded copy."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, "step")
        with _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        table = spark.read.schema(rows.schema).parquet(path)
        self._written.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this instance did not write."""
        self.keep_only(
            *(t for t, _ in self._written if not any(t is other for other in tables))
        )

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tables written by this instance except the given ones."""
        written, self._written = self._written, []
        for table, path in written:
            if any(table is other for other in tables):
                self._written.append((table, path))
            else:
                fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
                fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the ``with`` block and unpersist on exit.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="countwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    if original_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
