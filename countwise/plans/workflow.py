"""Resumable end-to-end pipeline from raw lines to counts of correct and incorrect predictions."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import fields
from countwise.operators.lookup import LookupTable
from countwise.operators.numbering import with_chunked_row_numbers
from countwise.plans import classification, training
from countwise.sources import files
from countwise.sources.files import Paths
from countwise.sources.lines import read_ordered_lines


def train_classify_tally(
    spark: SparkSession, train: Paths, test: Paths, output: str, ordered: bool = False
) -> DataFrame:
    """Run the count, probability, classify and tally stages, each on the previous stage's output.

    Each completed stage writes a marker with a fingerprint of its inputs. Reruns skip stages with
    a matching marker, so an interrupted run resumes and new test files do not trigger retraining.
    With ``ordered``, the count, verdict and tally files are sorted by key.
    """
    count_paths = [f"{output}/class_counts", f"{output}/attribute_counts"]
    model_path, verdicts_path, tally_path = (
        f"{output}/{name}" for name in ("probabilities", "verdicts", "tally")
    )
    train_fingerprint = files.digest(files.fingerprint(spark, train), ordered)
    combined_fingerprint = files.digest(
        train_fingerprint, files.fingerprint(spark, test)
    )

    def run_stage(
        output_dirs: Sequence[str], fingerprint: str, job: Callable, *paths: Paths
    ) -> None:
        markers = [
            f"{output_dir}/_FINISHED-{fingerprint}" for output_dir in output_dirs
        ]
        if not all(files.exists(spark, marker) for marker in markers):
            job(spark, *paths)
            for marker in markers:
                files.touch(spark, marker)

    count_job, classify_job, tally_job = (
        partial(job, ordered=ordered)
        for job in (
            training.count_records,
            classification.classify,
            classification.tally_verdicts,
        )
    )
    run_stage(count_paths, train_fingerprint, count_job, train, output)
    run_stage(
        [model_path],
        train_fingerprint,
        training.build_probabilities,
        count_paths,
        model_path,
    )
    run_stage(
        [verdicts_path],
        combined_fingerprint,
        classify_job,
        test,
        model_path,
        verdicts_path,
    )
    run_stage([tally_path], combined_fingerprint, tally_job, verdicts_path, tally_path)
    return classification.read_verdict_counts(spark, tally_path)


def index_lines(spark: SparkSession, outputs: Mapping[str, str]) -> DataFrame:
    """Read named text outputs as ``file``, ``line_key``, ``line_value`` and ``first_line`` columns.

    ``first_line`` is the 1-based line number of the key's first occurrence in that output, counted
    across part files in name order.
    """
    output_dfs = (
        read_ordered_lines(spark, path).withColumn("file", F.lit(name))
        for name, path in outputs.items()
    )
    split_key = F.struct("file", "line_id.file_path", "line_id.file_block_start")
    lines = with_chunked_row_numbers(
        reduce(DataFrame.union, output_dfs), split_key
    ).select(
        "file",
        fields.substring_before_last(F.col("line")).alias("line_key"),
        fields.substring_after_last(F.col("line")).alias("line_value"),
        "number",
    )

    def build_first_line_lookup(*key_cols: str) -> LookupTable:
        first_lines = lines.groupBy(*key_cols).agg(
            F.min("number").alias("first"), F.count("*").alias("n")
        )
        return LookupTable.measure(first_lines, key_cols, F.col("first"), F.col("n"))

    indexed_df = build_first_line_lookup("file").attach(lines, "of_file")
    indexed_df = build_first_line_lookup("file", "line_key").attach(
        indexed_df, "of_key"
    )
    return indexed_df.selectExpr(
        "file", "line_key", "line_value", "of_key - of_file + 1 AS first_line"
    )
