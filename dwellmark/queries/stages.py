"""Queries that run the three pipeline stages in scratch zones and read back their output."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.ml.registry import ModelVersions
from dwellmark.plans import features, formatted_zone, training
from dwellmark.plans.formatting import LISTING_COLUMNS, LOOKUP_COLUMNS
from dwellmark.plans.stages import Lake, PipelineRun
from dwellmark.queries import landed
from dwellmark.sources.landing import Landing
from dwellmark.storage.workspace import scratch_folder, scratch_zone


def formatted_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return deduplicated listing rows that have a snapshot date, with their official neighbourhood."""
    return _build_and_read_formatted(spark, landing_dir, "listings").selectExpr(
        *LISTING_COLUMNS
    )


def formatted_income(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the population and income index per neighbourhood and year."""
    return _build_and_read_formatted(spark, landing_dir, "income")


def formatted_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return yearly call counts per incident type and neighbourhood."""
    return _build_and_read_formatted(spark, landing_dir, "incidents")


def formatted_lookups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Combine the four place lookups into one table with one row per place."""
    return _build_and_read_formatted(spark, landing_dir, "lookups").selectExpr(
        *LOOKUP_COLUMNS
    )


def formatted_zone_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write all formatted tables and report rows read, rows written and columns dropped."""
    zone = scratch_zone(spark)
    formatted_zone.build_formatted_zone(Landing(spark, landing_dir), zone)
    return formatted_zone.summarize_zone(zone)


def price_feature_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the feature table: the city's 2020 and 2021 listings with integer features and area metrics."""
    landing = Landing(spark, landing_dir)
    lake = Lake.at(spark, scratch_folder(spark))
    formatted_zone.build_formatted_zone(
        landing, lake.formatted, tables=features.FEATURE_INPUTS
    )
    features.build_feature_table(lake.formatted, lake.exploitation)
    return features.feature_table(lake.exploitation).read()


def train_and_select(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tune a random forest and a decision tree, compare them on the test set and select the better one."""
    lake = Lake.at(spark, scratch_folder(spark))
    features_df, floor_fill = landed.price_features(Landing(spark, landing_dir))
    features.feature_table(lake.exploitation).overwrite(
        features_df, {"floor_fill": floor_fill}
    )
    registry = ModelVersions(lake.models)
    training.train_price_model(lake.exploitation, registry)
    runs_df = training.run_table(registry).read()
    return runs_df.selectExpr(
        "model",
        "num_trees",
        "max_depth",
        "train_rows",
        "test_rows",
        "test_rmse",
        "baseline_rmse",
        "selected",
    )


def landing_to_model_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run all stages, stopping and resuming before training, and summarize the stored outputs."""
    run = PipelineRun(
        Landing(spark, landing_dir), Lake.at(spark, scratch_folder(spark))
    )
    run.execute(["format", "features"])
    run.execute()
    return run.summary()


def _build_and_read_formatted(
    spark: SparkSession, landing_dir: str, table: str
) -> DataFrame:
    zone = scratch_zone(spark)
    formatted_zone.build_formatted_zone(
        Landing(spark, landing_dir), zone, tables=[table]
    )
    return zone.table(table).read()
