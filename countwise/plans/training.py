"""Jobs that aggregate records into counts and build saved models from them.

Each job overwrites its previous output and returns its result as a DataFrame. With ``ordered``,
count lines are written in ascending key order across all part files, which requires a global sort.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.fields import TAB
from countwise.layout import is_class_row
from countwise.operators import counting
from countwise.operators.probabilities import (
    fit_probabilities,
    probability_table,
    compute_word_rates,
)
from countwise.operators.records import cells, parse_records
from countwise.operators.smoothed_rule import AnySmoothedClassifier, fit_smoothed
from countwise.plans.preparation import read_records
from countwise.sources import model_files
from countwise.sources.files import Paths
from countwise.sources.lines import read_lines, write_lines
from countwise.sources.model_files import POSITION_FREE, SMOOTHED, ModelKind
from countwise.sources.scratch import materialize
from countwise.sources.tables import repartition_small_input, write_table


def count_classes(
    spark: SparkSession,
    source: Paths,
    output: str,
    separator: str = TAB,
    ordered: bool = False,
) -> DataFrame:
    """Write the number of records per class as count lines."""
    records = parse_records(read_lines(spark, source), separator)
    return model_files.write_counts(counting.class_counts(records), output, ordered)


def count_attributes(
    spark: SparkSession,
    source: Paths,
    output: str,
    separator: str = TAB,
    ordered: bool = False,
) -> DataFrame:
    """Write the number of records per position, value and class as count lines."""
    records = read_records(spark, source, separator)
    return model_files.write_counts(counting.attribute_counts(records), output, ordered)


def count_records(
    spark: SparkSession,
    source: Paths,
    output: str,
    separator: str = TAB,
    ordered: bool = False,
) -> DataFrame:
    """Write ``class_counts`` and ``attribute_counts`` from a single pass over the records."""
    counts = materialize(
        counting.build_count_table(read_records(spark, source, separator))
    )
    model_files.write_counts(
        counts.filter(is_class_row()), f"{output}/class_counts", ordered
    )
    model_files.write_counts(
        counts.filter(~is_class_row()), f"{output}/attribute_counts", ordered
    )
    return counts


def build_probabilities(spark: SparkSession, source: Paths, output: str) -> DataFrame:
    """Compute and write probability lines from any mix of class and attribute count files."""
    counts = model_files.read_counts(spark, source)
    probabilities = probability_table(materialize(counts))
    model_files.write_probabilities(probabilities, output)
    return probabilities


def train(
    spark: SparkSession,
    source: Paths,
    model: str,
    separator: str = TAB,
    text: bool = True,
) -> DataFrame:
    """Train the plain (unsmoothed) model and save it as typed tables.

    With ``text``, also write count files and probability lines. These text formats do not support
    values containing tabs.
    """
    if text:
        probabilities = probability_table(
            count_records(spark, source, model, separator)
        )
    else:
        probabilities = fit_probabilities(read_records(spark, source, separator))
    return model_files.save_model(probabilities, model, text)


def train_smoothed(
    spark: SparkSession,
    source: Paths,
    model: str,
    alpha: float = 1.0,
    separator: str = TAB,
) -> DataFrame:
    """Train and save a model with additive smoothing, which adds ``alpha`` to every count."""
    return save_smoothed(
        fit_smoothed(read_records(spark, source, separator), alpha), model
    )


def save_smoothed(classifier: AnySmoothedClassifier, model: str) -> DataFrame:
    """Save a smoothed model with its smoothing strength, and return its probability table."""
    model_kind = ModelKind(SMOOTHED, classifier.alpha)
    return model_files.save_model(
        classifier.probability_table(), model, text=False, kind=model_kind
    )


def train_position_free(
    spark: SparkSession, source: Paths, model: str, snapshots: bool = False
) -> DataFrame:
    """Train a bag-of-words model and save its priors, word rates and list of ``classes``.

    With ``snapshots``, also save the input ``lines``, the word-label ``pairs`` and the ``counts``
    for inspection. The first two are as large as the input.
    """
    lines = repartition_small_input(read_lines(spark, source))
    if snapshots:
        records = parse_records(write_table(lines, f"{model}/snapshots/lines"))
        write_table(
            cells(records, "label").select("value", "label"), f"{model}/snapshots/pairs"
        )
        counts = write_table(
            counting.build_word_count_table(records), f"{model}/snapshots/counts"
        )
    else:
        counts = materialize(counting.build_word_count_table(parse_records(lines)))
    model_kind = ModelKind(POSITION_FREE)
    word_rates = model_files.save_model(
        compute_word_rates(counts), model, text=False, kind=model_kind
    )
    classes = word_rates.filter(is_class_row()).select(F.col("label").alias("line"))
    write_lines(classes.orderBy("line"), f"{model}/classes")
    return word_rates
