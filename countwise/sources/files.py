"""File system utilities for any URI scheme that Spark can read."""

import hashlib
from collections.abc import Sequence
from itertools import count
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Paths = str | Sequence[str]

# Glob matching job output: part files, marker files, temporary files and checksums.
JOB_OUTPUT_NAMES = "{part-[0-9]*-c[0-9]*,_SUCCESS,_FINISHED-*,_temporary,.*.crc}"
# Archive subdirectory for previous output. Spark's readers skip names with a leading underscore.
EARLIER_OUTPUT = "_earlier"


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def folders_with(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """List the names of the subdirectories of ``parent`` that contain a ``marker`` file."""
    fs, pattern = resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def fingerprint(spark: SparkSession, paths: Paths) -> str:
    """Return a short hash that changes when any input file is added, removed or rewritten.

    Reads only file paths, sizes and modification times, not file contents.
    """
    listing = spark.read.format("binaryFile").load(as_list(paths))
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    summary = listing.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    return digest(*summary)


def digest(*parts: object) -> str:
    """Return a short, filename-safe hash of ``parts``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def archive_existing_output(rows: DataFrame, path: str) -> None:
    """Move existing job output in ``path`` to ``_earlier/N`` (N from 0) before writing ``rows``.

    Nothing is deleted, so a mistyped path or a failed rerun cannot cause data loss.
    Raises if the path contains anything other than job output, or if ``rows`` reads from it.
    """
    spark = rows.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(JOB_OUTPUT_NAMES)
    output_files = [
        status.getPath() for status in fs.listStatus(hadoop_path, output_filter)
    ]
    _, archive_root = resolve_hadoop_path(spark, f"{path}/{EARLIER_OUTPUT}")
    n_unexpected = (
        len(fs.listStatus(hadoop_path)) - len(output_files) - fs.exists(archive_root)
    )
    if n_unexpected or is_file(spark, path):
        raise FileExistsError(f"{path} holds something other than earlier job output")
    output_dir = fs.makeQualified(hadoop_path).toUri().getPath() + "/"
    if any(
        unquote(urlparse(uri).path).startswith(output_dir) for uri in rows.inputFiles()
    ):
        raise FileExistsError(f"{path} is both input and output")
    if not output_files:
        return
    archive_dir = next(
        dest for n in count() if not fs.exists(dest := archive_root.suffix(f"/{n}"))
    )
    fs.mkdirs(archive_dir)
    # Markers sort before part files, so partially archived output never appears complete.
    for file in sorted(output_files, key=lambda file: file.getName()):
        if not fs.rename(file, archive_dir.suffix(f"/{file.getName()}")):
            raise OSError(f"could not set {file} aside")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
