"""Schemas and readers for the input tables, stored as ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.records import parse_records
from countwise.sources.lines import LINE_SCHEMA
from countwise.sources.tables import repartition_small_input

LINE_WITH_METADATA_SCHEMA = f"{LINE_SCHEMA}, office string, recorded_at timestamp_ntz"
SCHEMAS = {
    "train_lines": LINE_WITH_METADATA_SCHEMA,
    "test_lines": LINE_WITH_METADATA_SCHEMA,
    "predicted_lines": LINE_SCHEMA,
    "count_lines": LINE_SCHEMA,
    "model_lines": LINE_SCHEMA,
    "token_lines": f"{LINE_SCHEMA}, held_out boolean",
    "wide_records": "record_id bigint, held_out boolean, features array<string>, label string",
    "respondents": (
        "respondent_id bigint, sector string, schooling string, dwelling string, members int, "
        "has_vehicle boolean, age int, weekly_hours double, rent double, label string"
    ),
    "documents": "doc_id bigint, text string, lang string",
}

# Feature columns of the respondents table. Age can be treated as categorical or numeric.
CATEGORIES = ("sector", "schooling", "dwelling", "members", "has_vehicle")
CATEGORIES_AND_AGE = (*CATEGORIES, "age")
MEASUREMENTS = ("age", "weekly_hours", "rent")

# One fold of documents is held out for testing; the rest are used for training.
DOCUMENT_FOLDS = 5


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path(data_dir, table_name))


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning small inputs to use all cores."""
    return repartition_small_input(read_table(spark, data_dir, table_name))


def read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the training set."""
    return parse_records(table(spark, data_dir, "train_lines"))


def read_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the test set."""
    return parse_records(table(spark, data_dir, "test_lines"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the bag-of-words records."""
    return parse_records(table(spark, data_dir, "token_lines"))


def label_documents(documents_df: DataFrame) -> DataFrame:
    """Add the document language as ``label`` and a ``held_out`` flag marking the test set."""
    new_columns = {
        "label": F.col("lang"),
        "held_out": F.col("doc_id") % DOCUMENT_FOLDS == 0,
    }
    return documents_df.withColumns(new_columns)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into training and test sets using the ``held_out`` flag."""
    return df.filter(~F.col("held_out")), df.filter(F.col("held_out"))
