"""A versioned Parquet table with atomic, idempotent upserts.

Each commit is written to a new directory and becomes visible only once its marker file exists, so
a failed job leaves the previous version intact. Each write has an idempotency tag, such as a
delivery or micro-batch ID, and is skipped if that tag is already committed. Files are never
deleted, so old versions stay readable. A table supports a single writer and concurrent readers.

No operation lists the full history. Versions and tags are looked up by path, and each commit
references its base version, so a reader opens only a few directories even with a long history.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countwise.sources import files
from countwise.sources.tables import create_literal_df

COMMIT_MARKER = "_COMMITTED"
SOURCE_SCHEMA = "source string, version int"

# Upserts since the last snapshot are merged on read; after this many, a new snapshot is written.
CHANGES_PER_SNAPSHOT = 10
# Tiered compaction fan-in: this many appends are compacted into one directory, recursively.
APPENDS_PER_FOLDER = 8


class Commit(NamedTuple):
    """A directory of rows applied on top of version ``base``. A snapshot has base 0.

    ``ledger`` is the latest version that has a source manifest, or 0 if there is none.
    """

    version: int
    base: int
    ledger: int
    tag: str
    attempt: str

    @classmethod
    def parse(cls, version: int, name: str) -> "Commit":
        base, ledger, tag, attempt = name.split("-")
        return cls(version, int(base), int(ledger), tag, attempt)

    @property
    def folder(self) -> str:
        return f"{self.version:08d}/{self.base}-{self.ledger}-{self.tag}-{self.attempt}"


class VersionedTable:
    """The table at ``path`` as of the time it was opened, plus this instance's own writes.

    ``key`` lists the primary key columns, which must not be null. ``version`` is the latest
    version number, starting at 1, or 0 before the first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _version int, _deleted boolean"
        upper_bound = 1
        while self._find(upper_bound):
            upper_bound *= 2
        self.version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._find(n)
        )

    def version_of(self, tag: str) -> int | None:
        """Return the version committed with ``tag``, or None if there is none."""
        tag_hash = files.digest(tag)
        candidates = map(
            int, files.names(self.spark, f"{self.path}/_tags/{tag_hash}/*")
        )
        committed = (
            n for n in candidates if n <= self.version and self._find(n).tag == tag_hash
        )
        return next(committed, None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commits = self._chain(self.version if version is None else version)
        if self.key and len(commits) > 1:
            df = self._merge(self._scan(commits[:1]), self._scan(commits[1:]))
        else:
            df = self._scan(commits)
        return df.filter(~F.col("_deleted")).select(*self.columns)

    def sources(self) -> DataFrame:
        """Return each ``source`` recorded by :meth:`add` and the ``version`` that ingested it."""
        ledger_version = self._ledger()
        if not ledger_version:
            return create_literal_df(self.spark, [], SOURCE_SCHEMA)
        manifest_path = f"{self.path}/{self._find(ledger_version).folder}.sources"
        return self.spark.read.schema(SOURCE_SCHEMA).parquet(manifest_path)

    def replace(self, rows: DataFrame, tag: str) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(_mark_not_deleted(rows), 0, tag)

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows`` to a table that has no primary key."""
        version, n_versions = self.version + 1, 1
        while version % (n_versions * APPENDS_PER_FOLDER) == 0:
            n_versions *= APPENDS_PER_FOLDER
        existing_df = self._scan(
            self._chain(self.version, down_to=version - n_versions)
        )
        compacted_df = rows.select(*self.columns).union(
            existing_df.select(*self.columns)
        )
        self._commit(_mark_not_deleted(compacted_df), version - n_versions, tag)

    def upsert(
        self,
        rows: DataFrame,
        tag: str,
        delete: Column | None = None,
        sources: DataFrame | None = None,
    ) -> None:
        """Insert or update ``rows``, one per key. Delete the keys where ``delete`` is true."""
        changes_df = (
            _mark_not_deleted(rows)
            if delete is None
            else rows.withColumn("_deleted", delete)
        )
        if len(self._chain(self.version)) <= CHANGES_PER_SNAPSHOT:
            self._commit(changes_df, self.version, tag, sources)
            return
        unchanged_df = self.read().join(changes_df, self.key, "left_anti")
        snapshot_df = unchanged_df.unionByName(
            changes_df.filter(~F.col("_deleted")).select(*self.columns)
        )
        self._commit(_mark_not_deleted(snapshot_df), 0, tag, sources)

    def add(
        self, increments_df: DataFrame, tag: str, sources: DataFrame | None = None
    ) -> None:
        """Add ``increments_df``, one row per key, to the stored totals. New keys start from zero.

        The ``source`` column of ``sources`` is recorded in the same commit.
        """
        value_cols = [name for name in self.columns if name not in self.key]
        existing_df = self.read().select(
            *self.key, F.struct(*value_cols).alias("_stored")
        )
        total_exprs = {
            c: F.col(c) + F.coalesce(F.col("_stored")[c], F.lit(0)) for c in value_cols
        }
        totals_df = increments_df.join(existing_df, self.key, "left").withColumns(
            total_exprs
        )
        self.upsert(totals_df, tag, sources=sources)

    def _commit(
        self,
        rows: DataFrame,
        base_version: int,
        tag: str,
        sources: DataFrame | None = None,
    ) -> None:
        if self.version_of(tag) is not None:
            return
        version = self.version + 1
        ledger_version = self._ledger() if sources is None else version
        commit = Commit(
            version,
            base_version,
            ledger_version,
            files.digest(tag),
            uuid.uuid4().hex[:8],
        )
        commit_dir = f"{self.path}/{commit.folder}"
        versioned_df = rows.select(
            *self.columns, F.lit(version).alias("_version"), "_deleted"
        )
        versioned_df.to(StructType.fromDDL(self._stored_schema)).write.parquet(
            commit_dir
        )
        if sources is not None:
            manifest_df = self.sources().union(sources.select("source", F.lit(version)))
            manifest_df.write.parquet(f"{commit_dir}.sources")
        files.ensure_directory(self.spark, f"{self.path}/_tags/{commit.tag}/{version}")
        files.touch(self.spark, f"{commit_dir}/{COMMIT_MARKER}")
        self.version = version

    def _find(self, version: int) -> Commit | None:
        committed_dirs = files.folders_with(
            self.spark, f"{self.path}/{version:08d}", COMMIT_MARKER
        )
        return Commit.parse(version, committed_dirs[0]) if committed_dirs else None

    def _ledger(self) -> int:
        return self._find(self.version).ledger if self.version else 0

    def _chain(self, version: int, down_to: int = 0) -> list[Commit]:
        """Return the commit chain from ``down_to`` (exclusive) to ``version``, oldest first."""
        if version > self.version:
            raise ValueError(f"{self.path} has no version {version}")
        commits = []
        while version > down_to:
            commits.insert(0, self._find(version))
            version = commits[0].base
        return commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_literal_df(self.spark, [], self._stored_schema).limit(0)
        commit_dirs = [f"{self.path}/{commit.folder}" for commit in commits]
        return self.spark.read.schema(self._stored_schema).parquet(*commit_dirs)

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        ranked_df = changes_df.withColumn("_rank", F.row_number().over(window))
        latest_df = ranked_df.filter(F.col("_rank") == 1).drop("_rank")
        return base_df.join(changes_df, self.key, "left_anti").unionByName(latest_df)


def _mark_not_deleted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_deleted", F.lit(False))
