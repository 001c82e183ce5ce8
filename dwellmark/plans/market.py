"""Asking price reports by area and period. All medians and quartiles are exact."""

from pyspark.sql import DataFrame

from dwellmark.functions.dates import month_number_from_date, snapshot_date
from dwellmark.functions.missing import are_positive_finite
from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.operators.fixed_effects import fit_period_effects
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import medians, quartiles
from dwellmark.operators.reshape import melt
from dwellmark.plans.features import AREA_KEY, CITY_SCOPE, Scope
from dwellmark.plans.formatting import filter_dated_listings
from dwellmark.storage.workspace import checkpoint

# Formatted listing columns required by these reports.
MARKET_COLUMNS = (
    "property_code",
    "folder",
    "year",
    "neighborhood",
    "municipality",
    "price",
    "size",
)

_HAS_VALID_PRICE = (
    f"neighborhood IS NOT NULL AND {are_positive_finite('price', 'size')}"
)


def yearly_indicators(
    listings: DataFrame, area_profiles: DataFrame, scope: Scope = CITY_SCOPE
) -> DataFrame:
    """Compute median prices per neighbourhood and year, and join them to the area profiles.

    Each listing counts once per group, however many snapshots it appears in. ``area_profiles`` comes
    from ``features.build_area_profiles``.
    """
    min_prices = (
        listings.filter(f"{_HAS_VALID_PRICE} AND {scope.in_municipality}")
        .groupBy(*AREA_KEY, "property_code")
        .agg(*named_columns(total="min(price)", per_m2="min(price / size)"))
    )
    unpivoted = melt(
        checkpoint(min_prices.drop("property_code")),
        ["total", "per_m2"],
        "double",
        AREA_KEY,
    )
    median_prices = (
        medians(unpivoted, [*AREA_KEY, "column_name"], "value")
        .groupBy(*AREA_KEY, *named_columns(listings="n"))
        .agg(
            *named_columns(
                median_price="max(median) FILTER (WHERE column_name = 'total')",
                median_price_per_m2="max(median) FILTER (WHERE column_name = 'per_m2')",
            )
        )
    )
    return median_prices.join(area_profiles, AREA_KEY, "left").selectExpr(
        *median_prices.columns,
        "pop",
        "rfd",
        "nof_incidents",
        "if(pop > 0, 1000D * nof_incidents / pop, NULL) AS incidents_per_1000",
        "if(rfd > 0, median_price_per_m2 / rfd, NULL) AS price_to_income",
    )


def monthly_trend(listings: DataFrame, scope: Scope = CITY_SCOPE) -> DataFrame:
    """Compute the median price per square metre by neighbourhood and month.

    Includes month-over-month and year-over-year ratios.
    """
    group_keys = ["neighborhood", "month_start"]
    valid_listings = listings.filter(f"{_HAS_VALID_PRICE} AND {scope.in_municipality}")
    min_prices = (
        assign(valid_listings, month_start=f"trunc({snapshot_date('folder')}, 'month')")
        .groupBy(*group_keys, "property_code")
        .agg(*named_columns(per_m2="min(price / size)"))
    )

    def build_lag_ratio(lag_months: int) -> str:
        return f"""try_divide(median, max(median) OVER (
            PARTITION BY neighborhood ORDER BY {month_number_from_date("month_start")}
            RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING))"""

    return medians(
        checkpoint(min_prices.drop("property_code")), group_keys, "per_m2"
    ).select(
        *group_keys,
        *named_columns(
            listings="n",
            median_price_per_m2="median",
            month_ratio=build_lag_ratio(1),
            year_ratio=build_lag_ratio(12),
        ),
    )


def find_price_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return rows whose price per square metre is outside Tukey's fences for their area and year."""
    unit_prices = checkpoint(
        listings.filter(_HAS_VALID_PRICE).selectExpr(
            "property_code", "folder", *AREA_KEY, "price / size AS price_per_m2"
        )
    )
    area_quartiles = materialize_lookup(
        quartiles(unit_prices, AREA_KEY, "price_per_m2")
    )
    direction_expr = f"""CASE
        WHEN price_per_m2 < q1 - {literal(iqr_multiplier)} * (q3 - q1) THEN 'low'
        WHEN price_per_m2 > q3 + {literal(iqr_multiplier)} * (q3 - q1) THEN 'high'
    END"""
    flagged = unit_prices.join(area_quartiles, AREA_KEY).selectExpr(
        *unit_prices.columns, "q1", "q3", f"{direction_expr} AS direction"
    )
    return flagged.filter("direction IS NOT NULL")


def district_rollup(features: DataFrame, district_lookup: DataFrame) -> DataFrame:
    """Roll up yearly prices by neighbourhood, district and city; see ``places.build_district_lookup``.

    Rows are pre-aggregated per listing before the three grouping sets expand them.
    """
    per_listing = (
        features.filter("price > 0 AND size > 0")
        .groupBy(*AREA_KEY, "property_code")
        .agg(*named_columns(n="count(*)", prices="sum(price)", sizes="sum(size)"))
    )
    grouped = per_listing.join(district_lookup, "neighborhood", "left").groupingSets(
        [("year", "district_id", "neighborhood"), ("year", "district_id"), ("year",)],
        "year",
        "district_id",
        "neighborhood",
    )
    totals = grouped.agg(
        *named_columns(
            level="CASE grouping_id() WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'district' ELSE 'city' END",
            n_rows="sum(n)",
            listings="count(DISTINCT property_code)",
            mean_price="sum(double(prices)) / sum(n)",
            price_per_m2="sum(double(prices)) / sum(double(sizes))",
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def repeat_listing_index(listings: DataFrame) -> DataFrame:
    """Compute a monthly price index, starting at 100, from within-listing price changes in raw listings."""
    observations = (
        filter_dated_listings(listings.filter(are_positive_finite("price")))
        .groupBy(
            *named_columns(
                unit="property_code", period=month_number_from_date("snapshot_date")
            )
        )
        .agg(*named_columns(value="ln(min(price))"))
    )
    return fit_period_effects(observations).select(
        *named_columns(
            month_start="make_date(int(period DIV 12), int(period % 12) + 1, 1)",
            listings="units",
            repeat_listings="repeat_units",
            price_index="100 * exp(effect)",
        )
    )
