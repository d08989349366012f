"""MLlib logistic regression baseline, trained on the same cells as the count models.

It fits attribute weights jointly, so its accuracy gain measures the cost of assuming independence.
"""

import warnings
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import ClassLabels
from countwise.operators.count_model import MOST_CLASSES
from countwise.operators.counting import class_counts, labeled
from countwise.sources.tables import collect_bounded


@dataclass(frozen=True)
class LogisticClassifier:
    """A fitted MLlib pipeline that predicts labels from cells."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        l2_penalty: float = 5.0,
        n_features: int = 2**15,
        tolerance: float = 1e-4,
        max_iterations: int = 1000,
    ) -> "LogisticClassifier":
        """Train on all labeled records.

        Every cell is hashed to one of ``n_features`` coefficients per class, which bounds the size
        of the model that MLlib broadcasts without dropping any cell. ``l2_penalty`` is relative to
        the summed loss, so regularization weakens as the dataset grows. Warns if the fit has not
        converged to ``tolerance`` after ``max_iterations``.
        """
        counts = collect_bounded(class_counts(records), MOST_CLASSES, "labels")
        if not counts:
            raise ValueError("there are no labeled records to train on")
        labels = sorted(row.label for row in counts)
        n_records = sum(row.n for row in counts)
        stages = [
            HashingTF(inputCol="_cells", outputCol="_vector", numFeatures=n_features),
            LogisticRegression(
                featuresCol="_vector",
                labelCol="_class",
                predictionCol="_predicted",
                probabilityCol="",
                rawPredictionCol="",
                family="multinomial",
                regParam=l2_penalty / n_records,
                standardization=False,
                maxIter=max_iterations,
                tol=tolerance,
            ),
            IndexToString(inputCol="_predicted", outputCol="prediction", labels=labels),
        ]
        indexed = labeled(records).withColumn("_class", ClassLabels(labels).place_of())
        model = Pipeline(stages=stages).fit(_with_cells(indexed))
        if model.stages[1].summary.totalIterations >= max_iterations:
            warnings.warn(
                f"the fit did not converge in {max_iterations} iterations", stacklevel=2
            )
        return cls(model)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction``."""
        return self.stages.transform(_with_cells(records)).select(
            *records.columns, "prediction"
        )


def _with_cells(records: DataFrame) -> DataFrame:
    tokens = F.expr(
        "transform(features, (value, pos) -> concat(string(pos), '=', value))"
    )
    return records.withColumn(
        "_cells", F.coalesce(F.array_compact(tokens), constants.string_array([]))
    )
