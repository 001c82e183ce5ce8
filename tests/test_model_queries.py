"""Test model queries on holdout accuracy and consistency, since they have no exact expected output."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from dwellmark.cli import QUERIES
from dwellmark.ml.dataset import TrainTestSplit
from dwellmark.ml.models import FOREST, TREE
from dwellmark.queries.sql import load_statement
from tests.support import assert_rows_equal, connect_duckdb, collect_sorted_tuples

MODEL_QUERIES = (
    "landing_to_model_run",
    "decision_tree_prices",
    "random_forest_prices",
    "model_error_by_neighborhood",
    "cross_validation_grid",
    "train_and_select",
    "feature_importance",
    "area_feature_ablation",
    "next_year_backtest",
    "retrain_and_promote",
    "score_saved_model",
    "stream_price_scoring",
    "underpriced_listings",
    "price_prediction_intervals",
    "row_split_optimism",
)


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    """Return a function that looks up a query's result by name.

    All queries run concurrently because fitting a small model leaves most cores idle.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(QUERIES[name], spark, medium_dir)
            for name in MODEL_QUERIES
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def expected(medium_dir):
    """Return the train/test split computed by the reference SQL."""
    features = connect_duckdb(medium_dir).sql(load_statement("split_features")).df()
    return TrainTestSplit(
        features[features.side == "train"], features[features.side == "test"]
    )


@pytest.fixture(scope="module")
def baseline(expected):
    return rms(expected.test.price - expected.train.price.mean())


def test_tree_leaves_predict_mean_of_their_training_rows(result, expected, baseline):
    predictions = result("decision_tree_prices").toPandas()
    train = predictions[predictions.side == "train"]
    test = predictions[predictions.side == "test"]
    leaf_means = train.groupby("prediction").price.mean()
    assert (len(train), len(test)) == tuple(map(len, expected))
    assert predictions.prediction.nunique() <= 32 and np.allclose(
        leaf_means.index, leaf_means
    )
    assert rms(test.price - test.prediction) < 0.9 * baseline


def test_forest_beats_baseline_and_neighborhood_errors_reconcile(
    result, expected, baseline
):
    predictions = result("random_forest_prices").toPandas()
    assert sorted(predictions.price) == sorted(expected.test.price)
    assert predictions.prediction.between(
        expected.train.price.min(), expected.train.price.max()
    ).all()
    assert rms(predictions.residual) < 0.65 * baseline
    area_metrics = result("model_error_by_neighborhood").toPandas()
    assert rms(np.repeat(area_metrics.rmse, area_metrics.test_rows)) == pytest.approx(
        rms(predictions.residual)
    )
    assert rms(
        np.repeat(area_metrics.baseline_rmse, area_metrics.test_rows)
    ) == pytest.approx(baseline)
    assert (area_metrics.bias.abs() <= area_metrics.mae).all() and (
        area_metrics.mae <= area_metrics.rmse
    ).all()


def test_cross_validation_and_model_selection_are_consistent(
    result, expected, baseline
):
    grid = result("cross_validation_grid").toPandas()
    param_cols = ["model", "num_trees", "max_depth"]
    assert len(grid) == len(grid.drop_duplicates([*param_cols, "fold"])) == 30
    assert np.allclose(grid.groupby(param_cols).rmse.transform("mean"), grid.mean_rmse)
    assert (
        grid.best
        == (grid.mean_rmse == grid.groupby("model").mean_rmse.transform("min"))
    ).all()
    assert (grid[grid.best].mean_rmse < 0.85 * grid.baseline_rmse.mean()).all()
    for row in grid.itertuples():
        y_val, y_train = (
            expected.train.price[(expected.train.fold == row.fold) == in_fold]
            for in_fold in (True, False)
        )
        assert (row.fit_rows, row.held_rows) == (len(y_train), len(y_val))
        assert row.baseline_rmse == pytest.approx(rms(y_val - y_train.mean()))

    best_models = result("train_and_select").toPandas()
    assert set(map(tuple, best_models[param_cols].values)) == set(
        map(tuple, grid[grid.best][param_cols].values)
    )
    [selected_model] = best_models[best_models.selected].itertuples()
    assert (selected_model.train_rows, selected_model.test_rows) == tuple(
        map(len, expected)
    )
    assert selected_model.baseline_rmse == pytest.approx(baseline)
    assert selected_model.test_rmse == best_models.test_rmse.min() < 0.65 * baseline


def test_end_to_end_run_records_same_models_as_standalone_training(result):
    run = result("landing_to_model_run").first()
    tree, forest = result("train_and_select").orderBy("model").collect()
    assert (run.rf_num_trees, run.rf_max_depth) == (forest.num_trees, forest.max_depth)
    assert (run.dt_max_depth, run.recorded_runs) == (tree.max_depth, 1)
    assert (run.rf_rmse, run.dt_rmse) == pytest.approx(
        (forest.test_rmse, tree.test_rmse)
    )
    assert run.best_model == (FOREST if forest.selected else TREE)


def test_feature_importance_is_high_for_size_and_low_for_plan_and_video(result):
    ranked = (
        result("feature_importance")
        .toPandas()
        .set_index("feature")
        .sort_values("position")
    )
    assert (
        sorted(ranked.slot) == list(range(17))
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.importance.sum() == pytest.approx(1) and ranked.position["size"] <= 3
    assert ranked.importance[["has_plan", "has_video"]].sum() < 0.05


def test_area_features_improve_model(result, baseline):
    variants = result("area_feature_ablation").toPandas().set_index("feature_set")
    assert variants.n_features.to_dict() == {
        "listing": 13,
        "listing_incidents": 14,
        "listing_income": 15,
        "all": 17,
    }
    assert (variants.test_rmse < 0.85 * baseline).all() and variants.gain[
        "all"
    ] > variants.gain["listing"] == 0


def test_backtest_evaluates_only_unseen_listings(result, medium_dir):
    features = connect_duckdb(medium_dir).sql(load_statement("split_features")).df()
    train = features[features.year == 2020]
    quarterly_metrics = result("next_year_backtest").toPandas()
    unseen_count = (~features.property_code.isin(train.property_code)).sum()
    assert quarterly_metrics.groupby("model").test_rows.sum().to_dict() == {
        FOREST: unseen_count,
        TREE: unseen_count,
    }
    assert set(quarterly_metrics.train_rows) == {len(train)}
    forest = quarterly_metrics[quarterly_metrics.model == FOREST]
    assert rms(np.repeat(forest.rmse, forest.test_rows)) < 0.7 * rms(
        np.repeat(forest.baseline_rmse, forest.test_rows)
    )


def test_retraining_promotes_version_with_lower_rmse(result, expected):
    old, new = result("retrain_and_promote").orderBy("version").collect()
    assert (old.train_rows, new.train_rows) == (
        (expected.train.year == 2020).sum(),
        len(expected.train),
    )
    assert old.test_rows == new.test_rows == (expected.test.year == 2021).sum()
    assert new.promoted == (new.test_rmse < old.test_rmse) != old.promoted
    assert all(
        version.test_rmse < 0.75 * version.baseline_rmse for version in (old, new)
    )


def test_saved_model_batch_and_streaming_predictions_match(
    result, medium_dir, expected, baseline
):
    batch_df = result("score_saved_model")
    assert_rows_equal(
        result("stream_price_scoring").drop("floor"),
        collect_sorted_tuples(batch_df),
        tolerance=0,
    )
    predictions = batch_df.toPandas()
    assert len(predictions) == len(
        connect_duckdb(medium_dir).sql(load_statement("price_feature_table"))
    )
    assert (predictions.scored == predictions.prediction.notna()).all()
    test = predictions[
        predictions.property_code.isin(expected.test.property_code)
    ].dropna()
    assert (
        len(test) == len(expected.test)
        and rms(test.price - test.prediction) < 0.75 * baseline
    )


def test_underpriced_listings_are_unique_and_ranked_by_discount(result):
    underpriced = result("underpriced_listings").toPandas().sort_values("position")
    assert (
        len(underpriced) > 50
        and underpriced.property_code.is_unique
        and underpriced.suspect.any()
    )
    assert (underpriced.price < underpriced.estimated_value).all()
    for _, group in underpriced.groupby(["neighborhood", "suspect"]):
        assert (
            list(group.position) == list(range(1, len(group) + 1))
            and group.discount.is_monotonic_decreasing
        )


def test_row_level_split_leaks_training_listings_into_test_set(
    result, expected, baseline
):
    by_listing, by_row = result("row_split_optimism").orderBy("split_rule").collect()
    n_rows = sum(map(len, expected))
    assert by_listing[1:5] == (
        n_rows,
        *map(len, expected),
        0,
    ) and by_listing.baseline_rmse == pytest.approx(baseline)
    assert by_row.n_rows == by_row.train_rows + by_row.test_rows == n_rows
    assert by_row.train_rows == pytest.approx(0.7 * n_rows, abs=2.5 * n_rows**0.5)
    assert by_row.seen_rows > 0.7 * by_row.test_rows
    assert all(
        metrics.test_rmse < 0.65 * metrics.baseline_rmse
        for metrics in (by_listing, by_row)
    )


def test_prediction_intervals_cover_about_90_percent_of_test_prices(result, expected):
    intervals = result("price_prediction_intervals").toPandas()
    assert (
        len(intervals) == len(expected.test)
        and intervals.prediction.between(intervals.low, intervals.high).all()
    )
    assert (
        intervals.covered.mean()
        == intervals.price.between(intervals.low, intervals.high).mean()
        == pytest.approx(0.9, abs=0.05)
    )
