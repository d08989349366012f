"""Pure-Python reference implementations of the models, used to validate the Spark jobs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow.parquet as pq

Scores = dict[str, float]


class Record(NamedTuple):
    id: int
    features: Sequence
    label: str | None
    weight: float = 1.0

    @property
    def cells(self) -> list[tuple[int, str]]:
        return [
            (pos, value) for pos, value in enumerate(self.features) if value is not None
        ]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_records(data_dir: str, table: str, **filters: object) -> list[Record]:
    """Parse records from the rows whose column values match ``filters``."""
    rows = [row for row in read_rows(data_dir, table) if filters.items() <= row.items()]
    parsed = [
        (row["line_id"], (row["line"] or "").rstrip("\t").split("\t")) for row in rows
    ]
    return [
        Record(line_id, fields[:-1], fields[-1])
        for line_id, fields in parsed
        if len(fields) > 1
    ]


def argmax_label(log_scores: Scores) -> str:
    max_score = max(log_scores.values())
    return min(
        label for label, score in log_scores.items() if score >= max_score - 1e-9
    )


def log_posteriors(log_scores: Scores) -> Scores:
    max_score = max(log_scores.values())
    log_total = max_score + math.log(
        sum(math.exp(score - max_score) for score in log_scores.values())
    )
    return {label: score - log_total for label, score in log_scores.items()}


def posteriors(log_scores: Scores) -> Scores:
    return {
        label: math.exp(score) for label, score in log_posteriors(log_scores).items()
    }


def decision(log_scores: Scores) -> tuple[str, float]:
    return argmax_label(log_scores), posteriors(log_scores)[argmax_label(log_scores)]


class SmoothedModel:
    """Naive Bayes with Laplace (add-one) smoothing."""

    def __init__(self, records: Iterable[Record]):
        self.sizes = Counter()
        self.counts = Counter()
        self.values = defaultdict(set)
        for record in records:
            self.sizes[record.label] += record.weight
            for pos, value in record.cells:
                self.counts[pos, value, record.label] += record.weight
                self.values[pos].add(value)
        self.priors = {
            label: size / self.sizes.total() for label, size in self.sizes.items()
        }

    def known_cells(self, record: Record) -> list[tuple[int, str]]:
        return [
            (pos, value)
            for pos, value in record.cells
            if value in self.values.get(pos, ())
        ]

    def log_factor(self, pos: int, value: str, label: str) -> float:
        denominator = self.sizes[label] + len(self.values[pos])
        return math.log((self.counts[pos, value, label] + 1) / denominator)

    def log_scores(
        self,
        record: Record,
        weights: Mapping[int, float] | None = None,
        priors: Scores | None = None,
    ) -> Scores:
        """Return log scores by label. If ``weights`` is given, skip positions missing from it."""
        scores = {
            label: math.log(prior) for label, prior in (priors or self.priors).items()
        }
        for pos, value in self.known_cells(record):
            weight = 1 if weights is None else weights.get(pos, 0)
            for label in scores:
                scores[label] += weight * self.log_factor(pos, value, label)
        return scores

    def n_right(
        self, records: Iterable[Record], weights: Mapping[int, float] | None = None
    ) -> int:
        return sum(
            argmax_label(self.log_scores(record, weights)) == record.label
            for record in records
        )

    def loss(
        self,
        records: Sequence[Record],
        weights: Mapping[int, float] | None = None,
        temperature: float = 1.0,
    ) -> float:
        total = 0.0
        for record in records:
            scores = self.log_scores(record, weights)
            total -= log_posteriors({c: s / temperature for c, s in scores.items()})[
                record.label
            ]
        return total / len(records)


def minimize(objective, low: float, high: float, steps: int) -> float:
    """Find the argmin of a unimodal function by ternary search."""
    for _ in range(steps):
        left = low + (high - low) * 0.45
        right = high - (high - low) * 0.45
        low, high = (
            (low, right) if objective(left) <= objective(right) else (left, high)
        )
    return (low + high) / 2


def forward_selection(
    train: list[Record], test: list[Record]
) -> list[tuple[int, int, int]]:
    model = SmoothedModel(train)
    selected = {}
    steps = []
    while scores := {
        p: model.n_right(test, selected | {p: 1})
        for p in model.values.keys() - selected
    }:
        best_pos = max(sorted(scores), key=scores.get)
        if scores[best_pos] <= model.n_right(test, selected):
            break
        selected[best_pos] = 1
        steps.append((len(selected), best_pos, scores[best_pos]))
    return steps


def estimate_shifted_priors(
    model: SmoothedModel, test: list[Record], iterations: int
) -> Scores:
    priors = model.priors
    for _ in range(iterations):
        test_probs = [
            posteriors(model.log_scores(record, priors=priors)) for record in test
        ]
        priors = {
            label: sum(probs[label] for probs in test_probs) / len(test_probs)
            for label in priors
        }
    return priors


def fit_semi_supervised(records: list[Record], iterations: int) -> SmoothedModel:
    labeled = [record for record in records if record.label is not None]
    unlabeled = [record for record in records if record.label is None]
    model = SmoothedModel(
        labeled + [r._replace(label=labeled[0].label, weight=0) for r in unlabeled]
    )
    for _ in range(iterations):
        soft_labeled = [
            record._replace(label=label, weight=posterior)
            for record in unlabeled
            for label, posterior in posteriors(model.log_scores(record)).items()
        ]
        model = SmoothedModel(labeled + soft_labeled)
    return model


def boosted_predictions(
    train: list[Record], test: list[Record], n_models: int
) -> list[tuple]:
    ensemble = []
    for _ in range(n_models):
        model = SmoothedModel(train)
        misclassified = [
            argmax_label(model.log_scores(record)) != record.label for record in train
        ]
        error = sum(
            record.weight for record, wrong in zip(train, misclassified) if wrong
        ) / len(train)
        boost = (len(model.priors) - 1) * (1 - error) / error if error else 0
        if boost <= 1 + 1e-9:
            ensemble = ensemble or [(model, 1.0)]
            break
        ensemble.append((model, math.log(boost)))
        weights = [
            record.weight * (boost if wrong else 1)
            for record, wrong in zip(train, misclassified)
        ]
        mean = sum(weights) / len(weights)
        train = [
            record._replace(weight=weight / mean)
            for record, weight in zip(train, weights)
        ]

    def predict(record: Record) -> str:
        votes = Counter()
        for estimator, weight in ensemble:
            votes[argmax_label(estimator.log_scores(record))] += weight
        return argmax_label(
            {label: math.log(weight) for label, weight in votes.items()}
        )

    return [(record.id, predict(record)) for record in test]


def conditional_mutual_information(
    train: list[Record], pos_a: int, pos_b: int
) -> float:
    triples = [
        (r.features[pos_a], r.features[pos_b], r.label)
        for r in train
        if len(r.features) > pos_b
    ]
    n_c = Counter(c for _, _, c in triples)
    n_ac = Counter((x, c) for x, _, c in triples)
    n_bc = Counter((y, c) for _, y, c in triples)
    return sum(
        n / len(triples) * math.log2(n * n_c[c] / (n_ac[x, c] * n_bc[y, c]))
        for (x, y, c), n in Counter(triples).items()
    )


def tree_parents(train: list[Record]) -> dict[int, int | None]:
    """Build the maximum spanning tree with Prim's algorithm, rooted at position 0."""
    pairs = list(combinations(range(max(len(record.features) for record in train)), 2))
    pairs.sort(key=lambda pair: -round(conditional_mutual_information(train, *pair), 9))
    parents = {0: None}
    while crossing_edges := [
        (a, b) for a, b in pairs if (a in parents) != (b in parents)
    ]:
        a, b = crossing_edges[0]
        parents.update({b: a} if a in parents else {a: b})
    return parents


def tree_predictions(train: list[Record], test: list[Record]) -> list[tuple]:
    model = SmoothedModel(train)
    parents = tree_parents(train)
    joint_counts = Counter(
        (a, b, r.label) for r in train for a in r.cells for b in r.cells
    )

    def log_score(record: Record, label: str) -> float:
        score = math.log(model.priors[label])
        known_values = dict(model.known_cells(record))
        for pos, value in known_values.items():
            if parents[pos] in known_values:
                parent = (parents[pos], known_values[parents[pos]])
                denominator = model.counts[(*parent, label)] + len(model.values[pos])
                score += math.log(
                    (joint_counts[(pos, value), parent, label] + 1) / denominator
                )
            else:
                score += model.log_factor(pos, value, label)
        return score

    return [
        (r.id, argmax_label({label: log_score(r, label) for label in model.priors}))
        for r in test
    ]


def minimize_weighted_loss(
    model: SmoothedModel, train: list[Record], n_passes: int
) -> float:
    """Return the minimum loss found by coordinate descent over feature weights in [0, 2]."""
    weights = dict.fromkeys(model.values, 1.0)
    for pos in list(weights) * n_passes:
        weights[pos] = minimize(
            lambda w, pos=pos: model.loss(train, weights | {pos: w}), 0, 2, 10
        )
    return model.loss(train, weights)


def multinomial_predictions(
    train: list[Record], test: list[Record], alpha: float
) -> list[tuple]:
    priors = SmoothedModel(train).priors
    vocabulary = {word for r in train for word in r.features}
    counts = Counter((word, r.label) for r in train for word in r.features)
    totals = Counter(r.label for r in train for _ in r.features)

    def log_score(record: Record, label: str) -> float:
        denominator = totals[label] + alpha * len(vocabulary)
        likelihoods = [
            (counts[w, label] + alpha) / denominator
            for w in record.features
            if w in vocabulary
        ]
        return sum(map(math.log, [priors[label], *likelihoods]))

    return [
        (r.id, r.label, argmax_label({c: log_score(r, c) for c in priors}))
        for r in test
    ]


def mean_joint_log_likelihood(records: list[Record]) -> float:
    """Fit a model to ``records`` and return the mean joint log likelihood of features and label."""
    model = SmoothedModel(records)
    return sum(model.log_scores(record)[record.label] for record in records) / len(
        records
    )
