"""Compute formatted data and features directly from a landing zone, for ad hoc queries.

The results match the tables stored by the first two pipeline stages, but no zone is written.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmark.ml.dataset import TrainTestSplit, to_train_test, with_split
from dwellmark.ml.models import SMALL_FOREST, TrainingSet
from dwellmark.ml.registry import ModelVersions
from dwellmark.parallel import run_concurrently
from dwellmark.plans import features, formatting
from dwellmark.plans.homes import resolve_home_ids
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import checkpoint


class Features(NamedTuple):
    """Feature table rows and the value used to impute their missing floors."""

    rows: DataFrame
    floor_fill: int | None


def listings(landing: Landing, columns: Sequence[str]) -> DataFrame:
    """Load and format the listings, returning the given columns."""
    locator = formatting.neighborhood_locator(landing.read("boundaries"))
    return formatting.format_listings(landing.read("listings"), locator, columns)


def income(landing: Landing) -> DataFrame:
    """Load and format the income data."""
    return formatting.format_income(landing.read("income"))


def incidents(landing: Landing) -> DataFrame:
    """Load and format the incident data."""
    return formatting.format_incidents(landing.read("incidents"))


def load_area_profiles(landing: Landing) -> DataFrame:
    """Load income and incident metrics with one row per neighbourhood and year."""
    return features.build_area_profiles(income(landing), incidents(landing))


def price_features(landing: Landing) -> Features:
    """Compute the feature table from the landing zone."""

    def load_in_scope_listings() -> tuple[DataFrame, int | None]:
        locator = formatting.neighborhood_locator(landing.read("boundaries"))
        in_scope_df = features.CITY_SCOPE.select_landed(landing.read("listings"))
        listings_df = checkpoint(
            formatting.format_listings(
                in_scope_df, locator, features.LISTING_FEATURE_COLUMNS
            )
        )
        return listings_df, features.mean_floor(listings_df)

    (listings_df, floor_fill), area_metrics = run_concurrently(
        landing.spark,
        load_in_scope_listings,
        lambda: features.join_area_metrics(income(landing), incidents(landing)),
    )
    return Features(
        features.build_feature_rows(listings_df, area_metrics, floor_fill), floor_fill
    )


def split(landing: Landing) -> DataFrame:
    """The complete feature rows with their side and fold, stored for repeated reading."""
    return checkpoint(with_split(price_features(landing).rows))


def load_train_test_split(landing: Landing) -> TrainTestSplit:
    """Return the training and test sets."""
    return to_train_test(split(landing))


def train_and_save_small_forest(feature_set: Features, registry: ModelVersions) -> int:
    """Fit a small forest on the training set, save it with the floor fill value and return its version."""
    model = TrainingSet.of(to_train_test(with_split(feature_set.rows)).train).fit(
        SMALL_FOREST
    )
    return registry.save(model, {"floor_fill": feature_set.floor_fill})


def load_features_and_homes(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Return the feature rows and the mapping from listing code to home ID."""
    feature_set, home_ids_df = run_concurrently(
        landing.spark,
        lambda: price_features(landing),
        lambda: resolve_home_ids(landing.read("listings")),
    )
    return feature_set.rows, home_ids_df
