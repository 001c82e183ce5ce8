"""Test invariants of model training, persistence and selection."""

import math

import pytest

from dwellmark.functions.sql import assign
from dwellmark.ml.dataset import (
    BY_ROW,
    NUM_FOLDS,
    TrainTestSplit,
    to_train_test,
    with_split,
)
from dwellmark.ml.encoding import encoder
from dwellmark.ml.evaluation import compare_price_baselines
from dwellmark.ml.models import DEEP_TREE, SHALLOW_TREE, SMALL_FOREST, TrainingSet
from dwellmark.ml.registry import ModelVersions, ModelNotFoundError
from dwellmark.ml.tuning import PARAM_GRID, best_per_family, cross_validate
from dwellmark.plans import model_studies, training
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import checkpoint
from tests.support import assert_rows_equal, collect_sorted_tuples


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return checkpoint(landed.price_features(Landing(spark, small_dir)).rows)


@pytest.fixture(scope="module")
def sides(features):
    return to_train_test(checkpoint(with_split(features)))


@pytest.fixture(scope="module")
def forest(sides):
    return TrainingSet.of(sides.train).fit(SMALL_FOREST)


def test_fit_is_independent_of_partitioning(sides, forest):
    refit_model = TrainingSet.of(sides.train.repartition(7)).fit(SMALL_FOREST)
    assert_rows_equal(
        refit_model.score(sides.test),
        collect_sorted_tuples(forest.score(sides.test)),
        tolerance=0,
    )


def test_fit_on_large_dataset_is_independent_of_parallelism(spark, sides, monkeypatch):
    train_df = assign(
        sides.train, distance="explode(sequence(distance, distance + 150))"
    )
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training_set = TrainingSet.of(train_df)
        predictions.append(
            collect_sorted_tuples(training_set.fit(SMALL_FOREST).score(sides.test))
        )
    assert training_set.examples.count() > 20_000 and predictions[0] == predictions[1]


def test_row_level_split_assigns_each_duplicate_independently_to_train_or_test(
    features,
):
    duplicates_df = assign(
        features.dropna().limit(1), copy="explode(sequence(1, 2000))"
    ).drop("copy")
    train_count, test_count = (
        split_df.count()
        for split_df in to_train_test(with_split(duplicates_df, rule=BY_ROW))
    )
    assert train_count + test_count == 2000 and train_count == pytest.approx(
        1400, abs=100
    )


def test_conformal_width_applies_finite_sample_correction(spark):
    for count, width in ((8, math.inf), (10, 10)):
        assert (
            model_studies.conformal_width(
                spark.range(1, count + 1).selectExpr("double(id) AS miss"), 90
            )
            == width
        )


def test_unseen_categories_are_scored_and_incomplete_rows_are_not(sides, forest):
    unseen_df = assign(
        sides.test, neighborhood="'unheard of'", status="9", price="int(NULL)"
    )
    assert_rows_equal(
        forest.score(unseen_df).selectExpr(
            "min(scored)", "count_if(isnull(prediction))"
        ),
        [(True, 0)],
    )
    for null_feature in ({"size": "int(NULL)"}, {"property_type": "string(NULL)"}):
        scores_df = forest.score(assign(sides.test, **null_feature)).select(
            "scored", "prediction"
        )
        assert_rows_equal(scores_df.distinct(), [(False, None)])


def test_training_handles_high_cardinality_neighborhoods_and_rejects_empty_input(sides):
    training_set = TrainingSet.of(
        assign(
            sides.train, neighborhood="string(xxhash64(property_code, folder) % 150)"
        )
    )
    assert training_set.bins > 200 and sum(
        training_set.fit(SHALLOW_TREE).importances()
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="no complete feature rows"):
        TrainingSet.of(sides.train.where("price < 0"))


def test_training_handles_unique_neighborhood_per_row(sides):
    train_df = assign(sides.train, neighborhood="string(xxhash64(*))")
    leaf_means_df = (
        TrainingSet.of(train_df)
        .fit(SHALLOW_TREE)
        .score(train_df)
        .groupBy("prediction")
        .avg("price")
    )
    assert all(
        prediction == pytest.approx(mean)
        for prediction, mean in leaf_means_df.collect()
    )


def test_saved_models_round_trip_and_promotion_keeps_current_version_on_tie(
    zone, features, sides, forest
):
    registry = ModelVersions(zone)
    weak_model = TrainingSet.of(assign(sides.train, price="1")).fit(SHALLOW_TREE)
    assert [registry.save(model) for model in (weak_model, forest, forest)] == [1, 2, 3]
    assert_rows_equal(
        registry.load(2).score(features),
        collect_sorted_tuples(forest.score(features)),
        tolerance=0,
    )
    assert [
        training.promote_if_better(registry, version, sides.test)
        for version in (1, 2, 3)
    ] == [1, 2, 2]
    assert registry.current() == 2 and training.run_table(registry).read().count() == 5
    for target_registry, version in (
        (registry, 4),
        (registry, 0),
        (ModelVersions(zone, "rent"), 1),
    ):
        with pytest.raises(ModelNotFoundError):
            target_registry.load(version)


def test_best_per_family_prefers_simpler_candidate_on_tie():
    assert set(best_per_family(dict.fromkeys(PARAM_GRID, 1.0))) == {
        SMALL_FOREST,
        SHALLOW_TREE,
    }
    assert DEEP_TREE in best_per_family(
        {**dict.fromkeys(PARAM_GRID, 1.0), DEEP_TREE: 0.9}
    )


def test_price_baselines_without_training_rows(sides):
    baselines_df = compare_price_baselines(
        TrainTestSplit(sides.train.where("price < 0"), sides.test)
    ).drop("test_rows")
    names = ("overall_mean", "neighborhood_mean", "neighborhood_rate")
    assert_rows_equal(
        baselines_df, [(name, None, None, name == "overall_mean") for name in names]
    )


def test_injected_discount_is_detected_without_changing_estimated_value(features):
    homes_df = features.selectExpr(
        "property_code", "property_code DIV 100 AS home_id"
    ).distinct()
    before_pdf = model_studies.predict_out_of_fold(
        features, homes_df, candidate=SMALL_FOREST
    ).toPandas()
    assert (
        len(before_pdf) == features.dropna().select("property_code").distinct().count()
    )
    listing = before_pdf.sort_values("property_code").iloc[0]
    price_expr = f"if(property_code = {listing.property_code}, {int(listing.prediction * 0.3)}, price)"
    after_df = model_studies.predict_out_of_fold(
        assign(features, price=price_expr), homes_df, candidate=SMALL_FOREST
    )
    [detected] = (
        model_studies.find_underpriced_listings(after_df)
        .where(f"property_code = {listing.property_code}")
        .collect()
    )
    assert (detected.estimated_value, detected.suspect) == (listing.prediction, True)
    assert detected.discount == pytest.approx(0.7, abs=1e-4)

    underpriced = (
        after_df.toPandas()
        .eval("discount = 1 - price / prediction")
        .query("discount > 0")
        .sort_values("discount")
    )
    top_listings = underpriced.groupby(
        ["neighborhood", underpriced.discount > 0.6]
    ).tail(2)
    assert_rows_equal(
        model_studies.find_underpriced_listings(after_df, 2).select("property_code"),
        zip(top_listings.property_code.tolist()),
    )


def test_cross_validation_fits_once_per_family_and_fold_and_matches_standalone_fits(
    sides, monkeypatch
):
    training_set = TrainingSet.of(sides.train)
    fit_vectors = TrainingSet.fit_vectors
    fit_calls = []

    def spy_fit_vectors(self, candidate, vectors):
        fit_calls.append(candidate)
        return fit_vectors(self, candidate, vectors)

    monkeypatch.setattr(TrainingSet, "fit_vectors", spy_fit_vectors)
    rmse_by_candidate = {
        score.candidate: score.rmse
        for score in cross_validate(training_set)
        if score.fold == 0
    }
    assert len(fit_calls) == 2 * NUM_FOLDS and set(rmse_by_candidate) == set(PARAM_GRID)
    vectors_df = encoder(training_set.indexer).transform(training_set.examples)
    for candidate in (SHALLOW_TREE, DEEP_TREE, SMALL_FOREST._replace(num_trees=20)):
        validation_df = fit_vectors(
            training_set, candidate, vectors_df.where("fold != 0")
        ).transform(vectors_df.where("fold = 0"))
        [standalone_rmse] = validation_df.selectExpr(
            "sqrt(sum(weight * pow(prediction - price, 2)) / sum(weight))"
        ).first()
        assert rmse_by_candidate[candidate] == pytest.approx(standalone_rmse, rel=1e-12)
