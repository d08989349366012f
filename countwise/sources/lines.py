"""Read and write text lines.

Lines come from text files, or from Parquet tables with one line per row. Spark's CSV source is
avoided on purpose: it trims, quotes, converts empty fields to nulls and truncates ragged rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import fields
from countwise.sources import files
from countwise.sources.scratch import materialize

LINE_SCHEMA = "line_id bigint, line string"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Number of low bits ``monotonically_increasing_id`` uses for the row number within a partition.
ROW_NUMBER_BITS = 33


def read_lines(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read ``line_id`` and ``line`` from any mix of files, directories and globs.

    Parquet tables provide their own IDs. IDs generated for text files are not stable across runs.
    """
    return read_lines_by_file(spark, paths).drop("file")


def read_lines_by_file(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Like :func:`read_lines`, but add a ``file`` column with each line's full source path."""
    paths, file_path = files.as_list(paths), F.col("_metadata.file_path")
    parquet_paths = [path for path in paths if _is_parquet(spark, path)]
    text_paths = [path for path in paths if path not in parquet_paths]
    dfs = (
        [read_line_table(spark, parquet_paths).select("line_id", "line", file_path)]
        if parquet_paths
        else []
    )
    if text_paths:
        dfs.append(
            spark.read.text(text_paths).select(
                F.monotonically_increasing_id(), "value", file_path
            )
        )
    return reduce(DataFrame.union, dfs).toDF("line_id", "line", "file")


def read_line_table(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read ``line_id`` and ``line`` from Parquet, for jobs that need stable IDs."""
    return spark.read.schema(LINE_SCHEMA).parquet(*files.as_list(paths))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but text line IDs sort by file name and position in the file."""
    if _is_parquet(spark, path):
        return read_line_table(spark, path)
    sort_key = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    return (
        spark.read.text(path)
        .select(F.struct(*sort_key), "value")
        .toDF("line_id", "line")
    )


def write_lines(lines: DataFrame, path: str, ordered: bool = False) -> None:
    """Write the ``line`` column as text in row order, archiving any existing output.

    If ``ordered``, lines are sorted ascending by key (all fields except the last) across the part
    files in file name order.
    """
    files.archive_existing_output(lines, path)
    line = F.col("line")
    if ordered:
        # Materialize because a sort scans its input twice. The ID spreads skewed keys across tasks.
        lines_with_id = materialize(
            lines.select(line, F.monotonically_increasing_id().alias("id"))
        )
        lines = lines_with_id.orderBy(fields.substring_before_last(line), "id")
    # Readers strip a file's leading BOM, so write it twice when it is part of the data.
    is_first_line = F.monotonically_increasing_id() % 2**ROW_NUMBER_BITS == 0
    with_bom = F.concat(F.lit(BYTE_ORDER_MARK), line)
    text = F.when(is_first_line & line.startswith(BYTE_ORDER_MARK), with_bom).otherwise(
        line
    )
    lines.select(text.alias("line")).write.mode("append").text(path)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    path = path.rstrip("/")
    return path.endswith(".parquet") or files.any_match(spark, f"{path}/*.parquet")
