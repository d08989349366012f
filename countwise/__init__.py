"""Count-based Bayesian classification of labeled records, as Spark DataFrame jobs."""

from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import parse_records, with_features
from countwise.operators.smoothed_rule import SmoothedClassifier, fit_smoothed
from countwise.plans.classification import load_classifier, load_counts
from countwise.plans.preparation import read_records
from countwise.session import build_session

__all__ = [
    "ProductClassifier",
    "SmoothedClassifier",
    "build_session",
    "fit_smoothed",
    "load_classifier",
    "load_counts",
    "parse_records",
    "read_records",
    "with_features",
]
