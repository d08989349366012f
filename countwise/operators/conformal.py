"""Split conformal prediction: class sets that contain the true class at a target coverage rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import TIE_TOLERANCE
from countwise.operators.counting import labeled
from countwise.operators.numbering import with_sorted_row_numbers
from countwise.operators.smoothed_rule import SmoothedClassifier, with_posteriors
from countwise.sources.scratch import materialize


def calibrate(
    classifier: SmoothedClassifier, records: DataFrame, inverse_alpha: int
) -> float:
    """Return the posterior threshold for a miscoverage rate of at most ``1 / inverse_alpha``.

    The labeled ``records`` must be held out from training. An unknown label has posterior 0.
    With too few records to guarantee coverage, the threshold is 0.
    """
    classes = classifier.classes
    scored_df = with_posteriors(classifier.log_scores(labeled(records)), classes)
    true_posterior = F.coalesce(
        F.get("posteriors", classes.place_of()), F.lit(0.0)
    ).alias("own")
    # The id avoids skew by letting the sort spread duplicates of a frequent record across tasks.
    posteriors_df = materialize(
        scored_df.select(true_posterior, F.monotonically_increasing_id().alias("id"))
    )
    k = (posteriors_df.count() + 1) // inverse_alpha
    if k == 0:
        return 0.0
    return (
        with_sorted_row_numbers(posteriors_df, "own", "id")
        .filter(F.col("number") == k - 1)
        .first()
        .own
    )


def with_prediction_sets(
    classifier: SmoothedClassifier, records: DataFrame, threshold: float
) -> DataFrame:
    """Add ``classes``, the labels with a posterior of at least ``threshold``, sorted ascending."""
    scored_df = with_posteriors(classifier.log_scores(records), classifier.classes)
    min_posterior = threshold * (1 - TIE_TOLERANCE)
    labels = constants.string_array(classifier.classes.labels)
    selected_labels = F.zip_with(
        labels, "posteriors", lambda label, p: F.when(p >= min_posterior, label)
    )
    return scored_df.select(
        *records.columns, F.array_compact(selected_labels).alias("classes")
    )
