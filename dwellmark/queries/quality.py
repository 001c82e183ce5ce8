"""Data profiling and quality audits for the sources and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.sql import literal
from dwellmark.ml.dataset import LABEL, NUMERIC_FEATURES
from dwellmark.operators import profiling
from dwellmark.operators.ordering import top_n_rows
from dwellmark.operators.reshape import union_by_name
from dwellmark.operators.statistics import pairwise_correlation
from dwellmark.parallel import run_concurrently
from dwellmark.plans import quality
from dwellmark.plans.revisions import INCIDENT_KEY
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing


def listing_value_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return value counts for five listing columns, to help decide which are worth keeping."""
    categorical_columns = ["municipality", "property_type", "top_new_development"]
    listings_df = Landing(spark, landing_dir).read("listings")
    columns = [*categorical_columns, "distance", "num_photos"]
    return profiling.value_counts(
        listings_df, columns, rarest_first=categorical_columns
    )


def missing_value_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the missing value rate for every listing and incident column."""
    landing = Landing(spark, landing_dir)
    return union_by_name(
        _with_table_name(name, profiling.profile_missing_values(landing.read(name)))
        for name in ("listings", "incidents")
    )


def duplicate_key_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report duplicate rows and key conflicts in each large source."""
    landing = Landing(spark, landing_dir)
    keys_by_source = {
        "listings": ["property_code", "folder"],
        "incidents": INCIDENT_KEY,
        "listing_documents": ["_id"],
    }
    return union_by_name(
        _with_table_name(
            name,
            profiling.audit_duplicates(
                landing.read(name).drop("landed_at"), key_columns
            ),
        )
        for name, key_columns in keys_by_source.items()
    )


def snapshot_column_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report column completeness per snapshot and flag columns that disappear or reappear."""
    return quality.detect_column_drift(Landing(spark, landing_dir).read("listings"))


def snapshot_arrival_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report missing weeks, late arrivals and duplicate deliveries in the snapshot feed."""
    return quality.audit_arrivals(Landing(spark, landing_dir).read("listings"))


def approx_frequent_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find values with a frequency of at least 0.5% in high-cardinality listing columns."""
    listings_df = Landing(spark, landing_dir).read("listings")
    columns = ["address", "neighborhood", "distance", "num_photos"]
    return profiling.find_frequent_values(listings_df, columns, share=0.005)


def approx_column_cardinality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every listing column."""
    return profiling.estimate_cardinality(Landing(spark, landing_dir).read("listings"))


def feature_row_loss(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report which steps of the feature table build drop listings, per neighbourhood and year."""
    landing = Landing(spark, landing_dir)
    columns = [
        "property_code",
        "neighborhood",
        "year",
        "municipality",
        "has_lift",
        "status",
    ]
    listings_df, profiles_df = run_concurrently(
        spark,
        lambda: landed.listings(landing, columns),
        lambda: landed.load_area_profiles(landing),
    )
    return quality.audit_row_loss(listings_df, profiles_df)


def feature_price_correlation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute pairwise correlations among the price and the numeric features."""
    features_df = landed.price_features(Landing(spark, landing_dir)).rows
    correlations_df = pairwise_correlation(features_df, [LABEL, *NUMERIC_FEATURES])
    return correlations_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def feature_year_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from 2020 to 2021."""
    return quality.measure_year_drift(
        landed.price_features(Landing(spark, landing_dir)).rows, 2020, 2021
    )


def preview_feature_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the first 20 feature rows in deterministic order, as a spot check after a build."""
    features_df = landed.price_features(Landing(spark, landing_dir)).rows
    listing_columns = ["property_code", "folder", "price", "size", "floor"]
    return top_n_rows(
        features_df,
        [*listing_columns, "neighborhood", "nof_incidents", "pop", "rfd"],
        20,
    )


def _with_table_name(name: str, profile_df: DataFrame) -> DataFrame:
    return profile_df.selectExpr(f"{literal(name)} AS table_name", "*")
