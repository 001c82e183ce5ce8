"""Incident and income history per neighbourhood."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from dwellmark.functions.dates import (
    month_number,
    month_number_from_date,
    snapshot_date,
)
from dwellmark.functions.sql import assign, named_columns
from dwellmark.operators.cleaning import drop_missing_rows
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import top_n_per_group
from dwellmark.parallel import run_concurrently
from dwellmark.plans.formatting import INCOME_YEAR_OFFSET
from dwellmark.storage.workspace import checkpoint


def get_top_incident_types(incidents: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent incident types per neighbourhood and year from formatted incidents."""
    group_columns = ["nom_barri", "year"]
    calls_by_type = checkpoint(
        drop_missing_rows(
            incidents, ["nom_barri", "descripcio_incident", "numero_incidents_gub"]
        )
        .groupBy(
            "nom_barri",
            *named_columns(year="nk_any", description="trim(descripcio_incident)"),
        )
        .agg(*named_columns(calls="sum(numero_incidents_gub)"))
    )
    previous_calls_expr = """max(calls) OVER (
        PARTITION BY nom_barri, description ORDER BY bigint(year)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    year_over_year_df = assign(calls_by_type, previous_calls=previous_calls_expr)
    top_types = top_n_per_group(
        year_over_year_df, group_columns, [desc("calls"), "description"], n
    )
    totals = calls_by_type.groupBy(*group_columns).agg(
        *named_columns(all_calls="sum(calls)")
    )
    return top_types.join(totals, group_columns).selectExpr(
        *group_columns,
        "position",
        "description",
        "calls",
        "try_divide(calls, all_calls) AS share",
        "previous_calls",
    )


def with_point_in_time_area_metrics(
    listings: DataFrame, income: DataFrame, monthly_incidents: DataFrame
) -> DataFrame:
    """Enrich formatted listings with area metrics, using only data from before their snapshot date.

    Adds ``rfd`` for the latest prior ``income_year`` and ``incidents_12m`` for the preceding twelve
    months. Both are precomputed per neighbourhood and period, so the listings need no sort or window.
    """
    income_periods, trailing_incidents = run_concurrently(
        listings.sparkSession,
        lambda: materialize_lookup(_income_validity_periods(income)),
        lambda: materialize_lookup(_trailing_incidents(monthly_incidents)),
    )
    as_of_condition = """neighborhood = neigh_name AND year > income_year
        AND (next_income_year IS NULL OR year <= next_income_year)"""
    return (
        assign(listings, month=month_number_from_date(snapshot_date("folder")))
        .join(income_periods, expr(as_of_condition), "left")
        .join(trailing_incidents, ["neighborhood", "month"], "left")
        .selectExpr(*listings.columns, "income_year", "rfd", "incidents_12m")
    )


def _income_validity_periods(income: DataFrame) -> DataFrame:
    yearly_income = (
        drop_missing_rows(income, ["neigh_name", "year", "rfd"])
        .groupBy(
            "neigh_name", *named_columns(income_year=f"year - {INCOME_YEAR_OFFSET}")
        )
        .agg(*named_columns(rfd="max(rfd)"))
    )
    next_year_expr = (
        "lead(income_year) OVER (PARTITION BY neigh_name ORDER BY income_year)"
    )
    return assign(yearly_income, next_income_year=next_year_expr)


def _trailing_incidents(incidents: DataFrame) -> DataFrame:
    """Compute trailing 12-month incident totals per neighbourhood, excluding the current month."""
    monthly_totals = (
        incidents.filter("nom_barri IS NOT NULL AND mes_any BETWEEN 1 AND 12")
        .groupBy(
            *named_columns(
                neighborhood="nom_barri", counted=month_number("nk_any", "mes_any")
            )
        )
        .agg(*named_columns(calls="sum(numero_incidents_gub)"))
    )
    exploded_df = monthly_totals.selectExpr(
        "*", "explode(sequence(counted + 1, counted + 12)) AS month"
    )
    return exploded_df.groupBy("neighborhood", "month").agg(
        *named_columns(incidents_12m="sum(calls)")
    )
