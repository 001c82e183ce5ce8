"""Feature preparation, training, evaluation and scoring queries for price models."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.ml import encoding, evaluation
from dwellmark.ml.dataset import to_train_test, with_split
from dwellmark.ml.models import LARGE_FOREST, SHALLOW_TREE, TrainingSet
from dwellmark.ml.registry import ModelVersions
from dwellmark.operators.cleaning import normalize_missing
from dwellmark.operators.imputation import fill_with_group_means
from dwellmark.operators.reshape import cast_to_int
from dwellmark.parallel import run_concurrently
from dwellmark.plans import model_studies, training
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import checkpoint, scratch_zone

_ROW_KEY = ("property_code", "folder")


def impute_listing_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Impute missing values in five numeric listing columns with the mean per property type."""
    numeric_columns = ["floor", "distance", "size", "rooms", "bathrooms"]
    listings_df = Landing(spark, landing_dir).read("listings")
    typed_df = normalize_missing(
        cast_to_int(listings_df, numeric_columns), ["property_type"]
    )
    imputed_df = fill_with_group_means(typed_df, numeric_columns, "property_type")
    return imputed_df.selectExpr(*_ROW_KEY, *numeric_columns, "filled")


def train_test_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assign each complete feature row to a split and fold, keeping a listing's snapshots together."""
    split_df = with_split(landed.price_features(Landing(spark, landing_dir)).rows)
    return split_df.selectExpr(*_ROW_KEY, "price", "side", "fold")


def split_leakage_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count test rows whose home also appears in the training set under another listing code."""
    features_df, home_ids_df = landed.load_features_and_homes(
        Landing(spark, landing_dir)
    )
    return model_studies.audit_split_leakage(with_split(features_df), home_ids_df)


def row_split_optimism(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure how much a random row split understates the forest's test error versus a split by listing."""
    return model_studies.split_rule_report(
        checkpoint(landed.price_features(Landing(spark, landing_dir)).rows)
    )


def category_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Index categorical feature values by their frequency in the training set."""
    split_df = with_split(landed.price_features(Landing(spark, landing_dir)).rows)
    return encoding.category_indexes(to_train_test(split_df).train)


def feature_vectors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the label and the 17 feature vector elements for every complete feature row."""
    split_df = with_split(landed.price_features(Landing(spark, landing_dir)).rows)
    encoder = encoding.encoder(encoding.fit_indexer(to_train_test(split_df).train))
    return encoding.unpack_feature_vector(
        encoder.transform(split_df), keep=[*_ROW_KEY, "side", "price"]
    )


def baseline_model_selection(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare the test errors of three simple price baselines that a model should outperform."""
    split_df = with_split(landed.price_features(Landing(spark, landing_dir)).rows)
    return evaluation.compare_price_baselines(to_train_test(split_df))


def decision_tree_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit a shallow regression tree and score every complete feature row."""
    split_df = landed.split(Landing(spark, landing_dir))
    model = TrainingSet.of(to_train_test(split_df).train).fit(SHALLOW_TREE)
    return model.score(split_df).selectExpr(*_ROW_KEY, "side", "price", "prediction")


def random_forest_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit a random forest and return the prediction and residual for every test row."""
    train_df, test_df = landed.load_train_test_split(Landing(spark, landing_dir))
    scored_df = TrainingSet.of(train_df).fit(LARGE_FOREST).score(test_df)
    return scored_df.selectExpr(
        *_ROW_KEY, "price", "prediction", "price - prediction AS residual"
    )


def price_prediction_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a random forest prediction and 90% prediction interval for every test row."""
    intervals_df = model_studies.prediction_intervals(
        landed.load_train_test_split(Landing(spark, landing_dir))
    )
    return intervals_df.selectExpr(
        *_ROW_KEY, "price", "prediction", "low", "high", "covered"
    )


def cross_validation_grid(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the validation error of every forest and tree configuration on each of five folds."""
    return model_studies.grid_report(
        landed.load_train_test_split(Landing(spark, landing_dir)).train
    )


def feature_importance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank features by their importance in the random forest price model."""
    return model_studies.importance_report(
        landed.load_train_test_split(Landing(spark, landing_dir)).train
    )


def model_error_by_neighborhood(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the random forest's bias and error per neighbourhood and year."""
    train_df, test_df = landed.load_train_test_split(Landing(spark, landing_dir))
    model = TrainingSet.of(train_df).fit(LARGE_FOREST)
    return evaluation.evaluate_model(model, test_df, by=["neighborhood", "year"])


def next_year_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backtest models trained on 2020 data against new 2021 listings, by quarter."""
    features_df = landed.price_features(Landing(spark, landing_dir)).rows
    return model_studies.backtest_report(checkpoint(features_df), 2020)


def area_feature_ablation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure how much the income and incident features contribute to the price model."""
    return model_studies.ablation_report(
        landed.load_train_test_split(Landing(spark, landing_dir))
    )


def underpriced_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank underpriced listings per neighbourhood using out-of-fold predictions, separating suspect ones."""
    features_df, home_ids_df = landed.load_features_and_homes(
        Landing(spark, landing_dir)
    )
    return model_studies.find_underpriced_listings(
        model_studies.predict_out_of_fold(features_df, home_ids_df)
    )


def score_saved_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Save a small random forest, load it by name and version, and score the whole feature table."""
    feature_set = landed.price_features(Landing(spark, landing_dir))
    zone = scratch_zone(spark)
    registry = ModelVersions(zone)
    version = landed.train_and_save_small_forest(feature_set, registry)
    scored_df = training.score_features(
        feature_set.rows, registry, version, zone
    ).read()
    return scored_df.selectExpr(*_ROW_KEY, "price", "scored", "prediction")


def retrain_and_promote(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Retrain the 2020 model with 2021 data included, and promote the new version only if it is better."""
    features_df, floor_fill = landed.price_features(Landing(spark, landing_dir))
    train_df, test_df = to_train_test(checkpoint(with_split(features_df)))
    champion, challenger = run_concurrently(
        spark,
        lambda: TrainingSet.of(train_df.filter("year = 2020")).fit(LARGE_FOREST),
        lambda: TrainingSet.of(train_df).fit(LARGE_FOREST),
    )
    registry = ModelVersions(scratch_zone(spark))
    metadata = {"floor_fill": floor_fill}
    registry.promote(registry.save(champion, metadata))
    training.promote_if_better(
        registry, registry.save(challenger, metadata), test_df.filter("year = 2021")
    )
    runs_df = training.run_table(registry).read()
    return runs_df.selectExpr(
        "version",
        "train_rows",
        "test_rows",
        "baseline_rmse",
        "test_rmse",
        "selected AS promoted",
    )
