"""WARC archives stored as seekable Zstandard bundles, with an index from record ids to frames.

An archive is a directory with ``bundles/*.warc.zst`` and the Parquet table ``index``. Spark builds
and parses the records; Python tasks only pack and unpack frames. Each task attempt writes bundles
under unique names, and Spark commits the index rows of only one attempt, so readers never see
orphaned files from a lost executor.
"""

import uuid
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.seekable_zstd import FrameReader, FrameWriter
from countwise.llm.support.batches import Batches
from countwise.llm.support.documents import text_bytes, valid_text
from countwise.llm.support.skew import get_shuffle_partitions, with_group_aggregates
from countwise.sources import files

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
INDEX_FIELDS = pa.schema(
    (name, pa.string() if type_name == "string" else pa.int64())
    for name, type_name in map(str.split, INDEX_SCHEMA.split(","))
)
FRAMES_PER_READ = 16

# WARC 1.1 and HTTP protocol constants.
LINE_END, BLANK_LINE = "\r\n", "\r\n\r\n"
HTTP_HEADER = (
    f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{BLANK_LINE}"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a ``response`` and the others as ``revisit`` records that refer to it. Frame and
    bundle sizes are uncompressed sizes. ``path`` must not exist, and must be on a filesystem that
    both Spark and Arrow can access: a shared disk, HDFS, S3 or GCS.

    Null html becomes an empty payload. Null ids sort last, and the header field for a null id or
    URL is omitted. Line breaks in a URL are percent-encoded. Duplicate rows are all written, with
    the same record id and type. Empty input produces an archive without bundles.
    """
    spark = pages.sparkSession
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.when(F.col("url").isNotNull(), valid_text("url")).alias("url"),
        text_bytes("html").alias("payload"),
        F.sha2(text_bytes("html"), 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    df = with_group_aggregates(df, "digest", "record_id", first=(F.min, sort_key))
    original_id = F.col("first.record_id")
    is_revisit = (F.octet_length("payload") >= min_revisit_bytes) & (
        original_id != F.col("record_id")
    )
    df = df.withColumn("refers_to", F.when(is_revisit, original_id))

    record = _serialize_record(date or datetime.now(timezone.utc))
    write_partition = partial(
        _write_bundles, _bundle_dir_uri(spark, path), frame_bytes, bundle_bytes
    )
    records = df.select("record_id", "page_id", record.alias("record"))
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index, which has one row per record.

    Columns are ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, index_subset: DataFrame | None = None
) -> DataFrame:
    """Read the records listed in ``index_subset`` (all by default), loading only their frames.

    Columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``digest``, ``refers_to`` (the
    record id of a revisit's response) and ``payload`` (null for a revisit).
    """
    index = read_index(spark, path) if index_subset is None else index_subset
    locations = index.select("bundle", "frame", "offset", "length")
    # Set the partition count explicitly: index rows are far smaller than the records they point to.
    n_partitions = get_shuffle_partitions(spark)
    partitioned = locations.repartition(
        n_partitions, "bundle", F.floor(F.col("frame") / FRAMES_PER_READ)
    )
    read_partition = partial(_read_records, _bundle_dir_uri(spark, path))
    sorted_locations = partitioned.sortWithinPartitions("bundle", "frame", "offset")
    records = sorted_locations.mapInArrow(
        read_partition, "header string, payload binary"
    )
    fields = F.str_to_map("header", F.lit(LINE_END), F.lit(": "))
    header = F.col("header")
    return records.withColumn("header", fields).select(
        header["WARC-Record-ID"].alias("record_id"),
        header["WARC-Type"].alias("record_type"),
        header["Page-ID"].cast("long").alias("page_id"),
        header["WARC-Target-URI"].alias("url"),
        F.substring_index(header["WARC-Payload-Digest"], ":", -1).alias("digest"),
        header["WARC-Refers-To"].alias("refers_to"),
        F.when(header["WARC-Type"] == "response", F.col("payload")).alias("payload"),
    )


def _record_id() -> Column:
    """Build a name-based UUID from the row, so that retries produce the same id."""
    hex_digest = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _serialize_record(date: datetime) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(payload) + len(HTTP_HEADER),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat(
        F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines), F.lit(BLANK_LINE)
    )
    parts = header, F.lit(HTTP_HEADER), payload, F.lit(BLANK_LINE)
    return F.concat(*(part.cast("binary") for part in parts))


def _bundle_dir_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, as executors share no working directory or default filesystem."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, f"{path}/bundles")
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_bundles(
    folder: str, frame_bytes: int, bundle_bytes: int, batches: Batches
) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for first_row in rows:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        index_entries = []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{bundle_name}", compression=None) as file:
            writer = FrameWriter(file, frame_bytes)
            for row in chain([first_row], rows):
                record_id, page_id, record = (value.as_py() for value in row)
                index_entries.append(
                    (record_id, page_id, bundle_name, *writer.add(record), len(record))
                )
                if writer.plain_bytes >= bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_entries, strict=True)), INDEX_FIELDS)


def _read_records(folder: str, batches: Batches) -> Batches:
    fs, root = FileSystem.from_uri(folder)
    locations = (loc for batch in batches for loc in batch.to_pylist())
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with fs.open_input_file(f"{root}/{bundle_name}") as file:
            reader = FrameReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = (
                    frame[loc["offset"] : loc["offset"] + loc["length"]]
                    for loc in frame_locations
                )
                yield pa.RecordBatch.from_pylist(
                    [_split_record(record) for record in records]
                )


def _split_record(record: bytes) -> dict:
    separator = BLANK_LINE.encode()
    header, _, payload = record.removesuffix(separator).split(separator, 2)
    return {"header": header.decode(), "payload": payload}
