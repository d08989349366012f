"""Tests comparing iterative queries with pure-Python references on small edge-case datasets."""

import pytest

from countwise.operators import calibration
from countwise.operators.attribute_weights import learn_weights
from countwise.operators.boosting import BoostedClassifier
from countwise.operators.smoothed_rule import SmoothedClassifier
from countwise.plans.variants import find_clusters, train_tree
from countwise.queries import inputs, smoothing, variants
from countwise.sources.model_files import load_model
from countwise.sources.scratch import ScratchTables
from tests import brute_force, made_up
from tests.brute_force import Record, SmoothedModel
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def train(awkward_dir):
    return brute_force.read_records(awkward_dir, "train_lines")


@pytest.fixture(scope="module")
def held_out(awkward_dir):
    return brute_force.read_records(awkward_dir, "test_lines")


def test_forward_selection_matches_reference(spark, awkward_dir, train, held_out):
    expected = brute_force.forward_selection(train, held_out)
    assert len(expected) > 1
    assert_same_rows(
        smoothing.forward_attribute_selection(spark, awkward_dir), expected
    )


def test_class_shift_matches_reference(spark, awkward_dir, train, held_out):
    model = SmoothedModel(train)
    shifted_priors = brute_force.estimate_shifted_priors(model, held_out, iterations=20)
    expected = [
        (label, model.priors[label], prior) for label, prior in shifted_priors.items()
    ]
    assert_same_rows(smoothing.estimate_class_shift(spark, awkward_dir), expected)


def test_shift_corrected_predictions_match_reference(
    spark, awkward_dir, train, held_out
):
    model = SmoothedModel(train)
    priors = brute_force.estimate_shifted_priors(model, held_out, iterations=20)
    expected = [
        (r.id, *brute_force.decision(model.log_scores(r, priors=priors)))
        for r in held_out
    ]
    assert_same_rows(
        smoothing.shift_corrected_predictions(spark, awkward_dir), expected
    )


def test_fitted_temperature_matches_reference(spark, awkward_dir, train, held_out):
    model = SmoothedModel(train)
    scorable = [record for record in held_out if record.label in model.priors]
    optimum = brute_force.minimize(
        lambda t: model.loss(scorable, temperature=t), 0.1, 10, steps=30
    )
    fitted = smoothing.fit_posterior_temperature(spark, awkward_dir).first()
    assert fitted.n == len(scorable) < len(held_out)
    assert fitted.temperature == pytest.approx(optimum, rel=1e-5)
    assert fitted.loss_before == pytest.approx(model.loss(scorable), rel=1e-9)
    assert fitted.loss_after == pytest.approx(
        model.loss(scorable, temperature=optimum), rel=1e-9
    )


@pytest.mark.parametrize(
    ("line", "temperature"),
    [("a yes", 0.1), ("a no", 10.0), ("unseen yes", 0.1), ("a other", None)],
)
def test_temperature_boundary_cases(spark, line, temperature):
    classifier = SmoothedClassifier.fit(made_up.records(spark, "a yes", "b no"))
    fitted = calibration.fit_temperature(
        classifier, made_up.records(spark, line)
    ).first()
    assert fitted.temperature == temperature


def test_semi_supervised_labels_match_reference(spark, awkward_dir):
    records = [
        Record(
            row["respondent_id"],
            list(map(row.get, inputs.CATEGORIES_AND_AGE)),
            row["label"],
        )
        for row in brute_force.read_rows(awkward_dir, "respondents")
    ]
    model = brute_force.fit_semi_supervised(records, iterations=10)
    unlabeled = [record for record in records if record.label is None]
    expected = [(r.id, *brute_force.decision(model.log_scores(r))) for r in unlabeled]
    assert_same_rows(variants.semi_supervised_labels(spark, awkward_dir), expected)


def test_boosted_predictions_match_reference(spark, awkward_dir, train, held_out):
    expected = brute_force.boosted_predictions(train, held_out, n_models=5)
    assert expected != brute_force.boosted_predictions(train, held_out, n_models=1)
    assert_same_rows(variants.boosted_predictions(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("texts", "prediction"),
    [(("a yes", "b no"), "yes"), (("a yes", "a no"), "no")],
    ids=["no mistakes", "no better than guessing"],
)
def test_boosting_uses_single_model_when_stopped_after_first_round(
    spark, texts, prediction
):
    classifier = BoostedClassifier.fit(made_up.records(spark, *texts), n_models=5)
    assert len(classifier.votes) == 1
    assert (
        classifier.predict(made_up.records(spark, "a ?")).first().prediction
        == prediction
    )


def test_boosting_recounts_only_cells_of_misclassified_records(spark, monkeypatch):
    original_write = ScratchTables.write
    recounted = []

    def spy_write(scratch, df):
        table = original_write(scratch, df)
        if "correct" in table.columns:
            recounted.append(
                {(row.correct, row.value) for row in table.collect() if row.pos >= 0}
            )
        return table

    monkeypatch.setattr(ScratchTables, "write", spy_write)
    train_df = made_up.records(spark, "a yes", "a yes", "a yes", "a no", "b no", "b no")
    BoostedClassifier.fit(train_df, n_models=2)
    assert recounted == [{(False, "a")}, set()]


def test_tree_predictions_match_reference(spark, awkward_dir, train, held_out):
    expected = brute_force.tree_predictions(train, held_out)
    assert_same_rows(variants.tree_augmented_predictions(spark, awkward_dir), expected)


def test_tree_exceeding_broadcast_limit_is_saved_and_matches_reference(
    spark, awkward_dir, train, held_out, limit_broadcasts, tmp_path
):
    limit_broadcasts(12_000)
    classifier = train_tree(
        inputs.read_training_records(spark, awkward_dir), str(tmp_path)
    )
    tree_df = spark.read.parquet(str(tmp_path / "tree")).select("pos", "parent")
    assert_same_rows(tree_df, brute_force.tree_parents(train).items())
    predictions_df = classifier.predict(inputs.read_test_records(spark, awkward_dir))
    expected = brute_force.tree_predictions(train, held_out)
    assert_same_rows(predictions_df.select("line_id", "prediction"), expected)


def test_learned_weights_minimize_loss_and_are_applied(
    spark, awkward_dir, train, held_out
):
    model = SmoothedModel(train)
    weights = dict(variants.learn_attribute_weights(spark, awkward_dir).collect())
    assert weights.keys() == model.values.keys()
    assert all(0 <= weight <= 2 for weight in weights.values())
    assert model.loss(train, weights) < model.loss(train)
    assert model.loss(train, weights) <= 1.01 * brute_force.minimize_weighted_loss(
        model, train, 4
    )
    expected = [
        (r.id, r.label, *brute_force.decision(model.log_scores(r, weights)))
        for r in held_out
    ]
    assert_same_rows(
        variants.weighted_attribute_predictions(spark, awkward_dir), expected
    )


def test_learned_weights_cover_all_positions_of_wide_record(spark):
    short_lines = [f"{n % 2} {n % 3} {'yes' if n % 4 else 'no'}" for n in range(20)]
    train_df = made_up.records(spark, *short_lines, "x " * 1500 + "yes")
    assert list(learn_weights(SmoothedClassifier.fit(train_df), train_df)) == list(
        range(1500)
    )


def test_clustering_is_independent_of_labels_and_partitioning(
    spark, awkward_dir, train, tmp_path
):
    assignments = variants.latent_class_clusters(spark, awkward_dir).collect()
    clusters = dict(assignments)
    assert sorted(row.line_id for row in assignments) == sorted(
        record.id for record in train
    )
    assert set(clusters.values()) <= set(range(5))
    vectors = {tuple(record.features) for record in train}
    assert len(
        {(tuple(record.features), clusters[record.id]) for record in train}
    ) == len(vectors)

    unlabeled_df = inputs.read_training_records(spark, awkward_dir).select(
        "line_id", "features"
    )
    reclustered_df = find_clusters(
        unlabeled_df.repartition(3), str(tmp_path), n_clusters=5
    )
    assert_same_rows(reclustered_df.drop("features"), assignments)
    priors = [
        row.p for row in load_model(spark, str(tmp_path)).filter("pos = -1").collect()
    ]
    assert len(priors) == 5 and sum(priors) == pytest.approx(1)


def test_clustering_improves_log_likelihood_over_single_cluster(spark, sample_dir):
    records = brute_force.read_records(sample_dir, "train_lines")
    clusters = dict(variants.latent_class_clusters(spark, sample_dir).collect())
    baseline_ll = brute_force.mean_joint_log_likelihood(
        [record._replace(label=0) for record in records]
    )
    clustered_ll = brute_force.mean_joint_log_likelihood(
        [r._replace(label=clusters[r.id]) for r in records]
    )
    assert clustered_ll >= baseline_ll + 2
