"""Approximate aggregations over landed listings that shuffle compact sketches instead of rows."""

from pyspark.sql import DataFrame

from dwellmark.functions.missing import are_positive_finite, text_or_null
from dwellmark.functions.sql import assign, named_columns
from dwellmark.operators.profiling import DISTINCT_SKETCH_BITS
from dwellmark.plans.formatting import filter_dated_listings

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def distinct_listings_by_period(listings: DataFrame) -> DataFrame:
    """Count rows and approximate distinct listings per portal label for each month, each year and 'all'.

    Only the monthly HyperLogLog sketches are built from rows; longer periods union those sketches.
    """
    monthly = (
        _prepare_sketch_input(listings)
        .groupBy("neighborhood", *named_columns(month="trunc(snapshot_date, 'month')"))
        .agg(
            *named_columns(
                n="count(*)",
                codes=f"hll_sketch_agg(property_code, {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    periods = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    return (
        monthly.selectExpr("*", periods)
        .groupBy("neighborhood", "period")
        .agg(
            *named_columns(
                n_rows="sum(n)", listings="hll_sketch_estimate(hll_union_agg(codes))"
            )
        )
    )


def price_percentiles(listings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of price per square meter by portal label and year."""
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    percentile_expr = (
        f"percentile_approx(price / size, array({quantiles}), {_QUANTILE_ACCURACY})"
    )
    aggregated = (
        _prepare_sketch_input(listings.filter(are_positive_finite("price", "size")))
        .groupBy("neighborhood", *named_columns(year="year(snapshot_date)"))
        .agg(*named_columns(n_rows="count(*)", estimates=percentile_expr))
    )
    columns = (
        f"estimates[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    )
    return aggregated.selectExpr("neighborhood", "year", "n_rows", *columns)


def _prepare_sketch_input(listings: DataFrame) -> DataFrame:
    return assign(
        filter_dated_listings(listings), neighborhood=text_or_null("neighborhood")
    )
