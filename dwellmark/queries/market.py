"""Reports on prices, supply and neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.parallel import run_concurrently
from dwellmark.plans import area_history, homes, market, sightings, sketches
from dwellmark.plans.formatting import clean_incidents
from dwellmark.plans.places import build_district_lookup
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing


def neighborhood_year_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return median prices, population, income and incidents per neighbourhood and year."""
    landing = Landing(spark, landing_dir)
    listings_df, profiles_df = run_concurrently(
        spark,
        lambda: landed.listings(landing, market.MARKET_COLUMNS),
        lambda: landed.load_area_profiles(landing),
    )
    return market.yearly_indicators(listings_df, profiles_df)


def district_price_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Roll up yearly asking prices at neighbourhood, district and city level."""
    landing = Landing(spark, landing_dir)
    lookup_dfs = map(landing.read, ["income_districts", "income_neighborhoods"])
    feature_set, districts_df = run_concurrently(
        spark,
        lambda: landed.price_features(landing),
        lambda: build_district_lookup(*lookup_dfs),
    )
    return market.district_rollup(feature_set.rows, districts_df)


def monthly_price_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each neighbourhood's monthly median price per square metre and its change."""
    return market.monthly_trend(
        landed.listings(Landing(spark, landing_dir), market.MARKET_COLUMNS)
    )


def price_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find listings whose price per square metre is an outlier for their area and year."""
    listings_df = landed.listings(Landing(spark, landing_dir), market.MARKET_COLUMNS)
    return market.find_price_outliers(listings_df)


def repeat_listing_price_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute a monthly asking-price index that controls for changes in the property mix."""
    return market.repeat_listing_index(Landing(spark, landing_dir).read("listings"))


def snapshot_churn(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count new, returning and removed listings, and price cuts and increases, per snapshot."""
    return sightings.compute_churn(
        sightings.extract_observations(Landing(spark, landing_dir).read("listings"))
    )


def time_on_market(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute survival rates by property type: the share of listings still active after N days."""
    return sightings.survival_by_type(Landing(spark, landing_dir).read("listings"))


def top_incident_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the five most frequent incident types per neighbourhood and year."""
    return area_history.get_top_incident_types(
        landed.incidents(Landing(spark, landing_dir))
    )


def point_in_time_area_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Join each listing to the income and incident metrics that predate its snapshot."""
    landing = Landing(spark, landing_dir)
    listings_df = landed.listings(
        landing, ["property_code", "folder", "neighborhood", "year"]
    )
    income_df = landed.income(landing)
    incidents_df = clean_incidents(landing.read("incidents"))
    return area_history.with_point_in_time_area_metrics(
        listings_df, income_df, incidents_df
    ).drop("year")


def comparable_listings_estimate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate each listing's price from its five nearest comparable listings."""
    return homes.estimate_from_comparables(Landing(spark, landing_dir).read("listings"))


def relisted_home_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group listings that refer to the same home."""
    return homes.build_home_groups(Landing(spark, landing_dir).read("listings"))


def approx_distinct_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate distinct listing counts per portal neighbourhood by month, by year and overall."""
    return sketches.distinct_listings_by_period(
        Landing(spark, landing_dir).read("listings")
    )


def approx_price_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate quantiles of price per square metre by portal neighbourhood and year."""
    return sketches.price_percentiles(Landing(spark, landing_dir).read("listings"))
