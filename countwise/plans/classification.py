"""Jobs that classify records, validate predictions and count verdicts.

A verdict line is a record's attributes followed by ``true`` or ``false``. Each job overwrites its
previous output and returns its result as a DataFrame. With ``ordered``, lines are written in
ascending key order across all part files, which requires a global sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.fields import TAB
from countwise.layout import is_class_row
from countwise.operators.consistency import check_label_consistency
from countwise.operators.count_model import CountModel
from countwise.operators.evaluation import mark_correct, tally
from countwise.operators.long_form import LongFormClassifier
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import (
    parse_records,
    parse_unlabeled,
    parse_vectors,
    with_features,
)
from countwise.operators.smoothed_rule import (
    AnySmoothedClassifier,
    smoothed_from_counts,
)
from countwise.plans.preparation import read_records
from countwise.sources import model_files
from countwise.sources.files import Paths, as_list
from countwise.sources.lines import read_lines, write_lines
from countwise.sources.scratch import materialize
from countwise.sources.tables import repartition_small_input, write_table

Classifier = ProductClassifier | LongFormClassifier | AnySmoothedClassifier

# Placeholder label written when no class scores above zero for a record.
NO_PREDICTION = "<none>"


def load_classifier(spark: SparkSession, model: str) -> Classifier:
    """Load a classifier from a model directory, a release directory or probability text files.

    Smoothed models use their saved scoring rule and smoothing strength. Position-free models are
    rejected because their values have no positions; load them with :func:`load_counts` and pass
    the result to a ``WordClassifier``.
    """
    model_kind = model_files.load_kind(spark, model)
    if model_kind.rule == model_files.SMOOTHED:
        return smoothed_from_counts(
            model_files.load_model(spark, model), model_kind.alpha
        )
    return ProductClassifier.from_probabilities(
        model_files.load_plain_model(spark, model)
    )


def load_counts(spark: SparkSession, model: str) -> CountModel:
    """Load a saved model's counts, which can be used to build a classifier for any scoring rule."""
    return CountModel.from_counts(model_files.load_model(spark, model))


def classify(
    spark: SparkSession,
    source: Paths,
    model: str,
    output: str,
    keep_result: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Classify labeled records with a saved model and write one verdict line per record.

    The returned DataFrame also includes ids and predictions, which verdict lines omit. Each action
    on it rescores the records unless ``keep_result`` materializes it in the shared directory.
    """
    predictions = load_classifier(spark, model).predict(read_records(spark, source))
    return _write_verdicts(predictions, output, keep_result, ordered)


def classify_listed(
    spark: SparkSession,
    source: Paths,
    model: str,
    class_list: str,
    output: str,
    keep_result: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Classify labeled records using only the classes listed in a class count file.

    Ties go to the class listed first. Writes verdict lines to ``verdicts`` and any listed classes
    the model cannot predict to ``without_prior``. See :func:`classify` for the return value.
    """
    listed_classes = materialize(model_files.read_class_list(spark, class_list))
    probabilities = model_files.load_plain_model(spark, model)
    unknown_classes = listed_classes.join(
        probabilities.filter(is_class_row()), "label", "left_anti"
    ).orderBy("tie_order")
    write_lines(
        unknown_classes.select(F.col("label").alias("line")), f"{output}/without_prior"
    )
    classifier = ProductClassifier.from_probabilities(probabilities, listed_classes)
    predictions = classifier.predict(read_records(spark, source))
    return _write_verdicts(
        predictions, f"{output}/verdicts", keep_result, ordered, "score"
    )


def predict(
    spark: SparkSession,
    source: Paths,
    model: str,
    output: str,
    labeled: bool = False,
    fallback: str = NO_PREDICTION,
) -> DataFrame:
    """Write each record's attributes followed by the label predicted by a saved model.

    If the input is ``labeled``, the prediction replaces the last field. The output matches the
    format :func:`audit` expects. Records with no class scoring above zero get the ``fallback``
    label, so an audit counts them as mismatches.
    """
    lines = repartition_small_input(read_lines(spark, source))
    records = parse_records(lines) if labeled else parse_unlabeled(lines)
    predictions = (
        load_classifier(spark, model).predict(records).fillna({"prediction": fallback})
    )
    _write_records(predictions, "features", "prediction", output)
    return parse_vectors(read_lines(spark, output)).select("attributes", "label")


def label_table(
    spark: SparkSession, table: str, attributes: Sequence[str], output: str
) -> DataFrame:
    """Train on the labeled rows of a Parquet table and predict rows with a null ``label``.

    Predicted rows are written with their original columns plus ``prediction`` and ``score``.
    """
    records = with_features(
        repartition_small_input(spark.read.parquet(table)), attributes
    )
    predictions = ProductClassifier.fit(records).predict(
        records.filter(F.col("label").isNull())
    )
    return write_table(predictions.drop("features"), output)


def tally_verdicts(
    spark: SparkSession, source: Paths, output: str, ordered: bool = False
) -> DataFrame:
    """Count verdict lines by their last field, without normalizing its value."""
    verdict_counts = tally(parse_vectors(read_lines(spark, source)), "label")
    _write_records(verdict_counts, "label", "n", output, ordered)
    return read_verdict_counts(spark, output)


def read_verdict_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved verdict counts as ``verdict`` and ``n`` columns."""
    return parse_vectors(read_lines(spark, path)).selectExpr(
        "attributes AS verdict", "bigint(label) AS n"
    )


def verify(
    spark: SparkSession, source: Paths, output: str, ordered: bool = False
) -> DataFrame:
    """Write one verdict line per distinct feature vector, indicating whether its labels all match.

    Pass ground truth and predicted records together to validate an external system's predictions.
    """
    verdicts = check_label_consistency(parse_vectors(read_lines(spark, source)))
    _write_records(verdicts, "attributes", "consistent", output, ordered)
    return parse_vectors(read_lines(spark, output)).selectExpr(
        "attributes", "boolean(label) AS consistent"
    )


def audit(
    spark: SparkSession, truth: Paths, predicted: Paths, output: str
) -> DataFrame:
    """Validate predictions against ground truth and write ``verdicts`` and their ``tally``."""
    verify(spark, as_list(truth) + as_list(predicted), f"{output}/verdicts")
    return tally_verdicts(spark, f"{output}/verdicts", f"{output}/tally")


def _write_verdicts(
    predicted: DataFrame,
    output: str,
    keep_result: bool,
    ordered: bool,
    *extra_cols: str,
) -> DataFrame:
    columns = ["line_id", "label", "prediction", *extra_cols, "correct"]
    attributes_col = F.concat_ws(TAB, "features").alias("attributes")
    verdicts = mark_correct(predicted).select(*columns, attributes_col)
    if keep_result:
        verdicts = materialize(verdicts)
    _write_records(verdicts, "attributes", "correct", output, ordered)
    return verdicts.drop("attributes")


def _write_records(
    rows: DataFrame, key_col: str, value_col: str, output: str, ordered: bool = False
) -> None:
    """Write ``key_col`` and ``value_col`` as tab-separated lines.

    ``key_col`` (a string or array) was parsed from lines, so it needs no check for line breaks.
    """
    line = F.concat_ws(TAB, key_col, F.col(value_col).cast("string"))
    write_lines(rows.select(line.alias("line")), output, ordered)
