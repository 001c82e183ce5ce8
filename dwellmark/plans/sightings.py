"""Price history, churn and time-on-market metrics derived from listing snapshots.

A *sighting* is one observation of a listing per snapshot date, with its lowest valid price that day.
Deduplicating to this grain first limits each listing's window partition to one row per date,
regardless of how often the listing was redelivered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, product

from dwellmark.functions.missing import are_positive_finite, text_or_null
from dwellmark.functions.sql import assign, named_columns
from dwellmark.plans.formatting import filter_dated_listings
from dwellmark.storage.workspace import checkpoint

MAX_SPELL_GAP_DAYS = 21
_LISTING_DATE_WINDOW = "OVER (PARTITION BY property_code ORDER BY snapshot_date)"


def extract_observations(listings: DataFrame) -> DataFrame:
    """Reduce landed rows to observations: ``property_code``, ``snapshot_date`` and a nullable ``price``."""
    cleaned = assign(
        filter_dated_listings(listings),
        price=f"if({are_positive_finite('price')}, price, NULL)",
    )
    return min_price_per_date(cleaned)


def min_price_per_date(sightings: DataFrame) -> DataFrame:
    """Deduplicate observations by listing and date, keeping the lowest price."""
    return sightings.groupBy("property_code", "snapshot_date").agg(
        *named_columns(price="min(price)")
    )


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Pair each ``snapshot_date`` with its ``previous_date``. The result is broadcast (at most one row per day)."""
    dates = df.selectExpr("sort_array(collect_set(snapshot_date)) AS dates")
    date_pair = "struct(day AS snapshot_date, get(dates, i - 1) AS previous_date)"
    return broadcast(
        dates.selectExpr(f"inline(transform(dates, (day, i) -> {date_pair}))")
    )


def price_periods(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per constant-price period, valid until the next starts."""
    ordered = assign(
        sightings.filter("price IS NOT NULL"),
        previous_price=f"lag(price) {_LISTING_DATE_WINDOW}",
        number=f"row_number() {_LISTING_DATE_WINDOW}",
        total="count(*) OVER (PARTITION BY property_code)",
    )
    return ordered.filter("price IS DISTINCT FROM previous_price").select(
        "property_code",
        *named_columns(
            valid_from="snapshot_date",
            valid_to=f"lead(snapshot_date) {_LISTING_DATE_WINDOW}",
        ),
        "price",
        "previous_price",
        *named_columns(
            sightings=f"coalesce(lead(number) {_LISTING_DATE_WINDOW}, total + 1) - number"
        ),
    )


def price_cuts(sightings: DataFrame) -> DataFrame:
    """Return listings whose latest price is below their peak price, with the first date of that peak."""
    price_stats = (
        sightings.filter("price IS NOT NULL")
        .groupBy("property_code")
        .agg(
            *named_columns(
                last_seen="max(snapshot_date)",
                last_price="max_by(price, snapshot_date)",
                peak_date="min(struct(-price, snapshot_date)).snapshot_date",
                peak_price="max(price)",
            )
        )
        .withColumnRenamed("last_price", "price")
    )
    return assign(price_stats.filter("price < peak_price"), cut="peak_price - price")


def market_spells(
    sightings: DataFrame, max_gap_days: int = MAX_SPELL_GAP_DAYS
) -> DataFrame:
    """Sessionize observations into on-market periods, splitting on gaps longer than ``max_gap_days``."""
    gaps = assign(
        sightings,
        gap=f"datediff(snapshot_date, lag(snapshot_date) {_LISTING_DATE_WINDOW})",
    )
    sessionized = assign(
        gaps, spell=f"count_if(gap > {max_gap_days}) {_LISTING_DATE_WINDOW}"
    )
    aggregations = named_columns(
        first_seen="min(snapshot_date)",
        last_seen="max(snapshot_date)",
        sightings="count(*)",
        min_price="min(price)",
    )
    return (
        sessionized.groupBy("property_code", "spell").agg(*aggregations).drop("spell")
    )


def compute_churn(sightings: DataFrame) -> DataFrame:
    """Count each snapshot's active listings and those added, relisted, removed or repriced since the previous one."""
    lagged = assign(
        sightings,
        seen_before=f"lag(snapshot_date) {_LISTING_DATE_WINDOW}",
        price_before=f"lag(price) {_LISTING_DATE_WINDOW}",
    )
    transitions = checkpoint(
        lagged.groupBy("snapshot_date", "seen_before").agg(
            *named_columns(
                listings="count(*)",
                down="count_if(price < price_before)",
                up="count_if(price > price_before)",
            )
        )
    )
    per_date = (
        transitions.join(snapshot_calendar(transitions), "snapshot_date")
        .groupBy("snapshot_date", "previous_date")
        .agg(
            *named_columns(
                active="sum(listings)",
                added="sum(if(seen_before IS NULL, listings, 0))",
                returned="sum(if(seen_before < previous_date, listings, 0))",
                cheaper="sum(if(seen_before = previous_date, down, 0))",
                dearer="sum(if(seen_before = previous_date, up, 0))",
            )
        )
    )
    previous_counts = transitions.groupBy(
        *named_columns(previous_date="snapshot_date")
    ).agg(*named_columns(were="sum(listings)"))
    return per_date.join(
        broadcast(previous_counts), "previous_date", "left"
    ).selectExpr(
        "snapshot_date",
        "active",
        "added",
        "returned",
        "coalesce(were, 0) + added + returned - active AS removed",
        "cheaper",
        "dearer",
    )


def survival_by_type(listings: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over days listed for each property type.

    Listings in the latest snapshot are right-censored: they count as at risk but not as events.
    """
    lifetimes = (
        filter_dated_listings(listings)
        .groupBy("property_code")
        .agg(
            *named_columns(
                kind=f"min({text_or_null('property_type')})",
                days="datediff(max(snapshot_date), min(snapshot_date))",
                last_seen="max(snapshot_date)",
            )
        )
    )
    cohorts = checkpoint(
        lifetimes.groupBy("kind", "days", "last_seen").agg(*named_columns(n="count(*)"))
    )
    latest_date = cohorts.selectExpr("max(last_seen)").scalar()
    durations = (
        cohorts.withColumn("latest", latest_date)
        .groupBy(*named_columns(property_type="kind"), "days")
        .agg(
            *named_columns(listings="sum(n)", ended="sum(if(last_seen < latest, n, 0))")
        )
    )
    at_risk = "sum(listings) OVER (PARTITION BY property_type ORDER BY days DESC)"
    cumulative_window = Window.partitionBy("property_type").orderBy("days")
    return assign(durations, at_risk=at_risk).select(
        "property_type",
        "days",
        "at_risk",
        "ended",
        product(expr("1 - ended / at_risk"))
        .over(cumulative_window)
        .alias("still_listed"),
    )
