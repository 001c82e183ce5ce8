"""Synthetic data for a town with two square neighbourhoods, for tests that assert exact values."""

import json
from pathlib import Path

from tests.support import append_landing_rows, make_listing

WEST = {"longitude": 0.5, "latitude": 0.5}
EAST = {"longitude": 1.5, "latitude": 0.5}


def home(code: int, day: str = "2020_03_14", **columns) -> dict:
    """Build a listing row that, by default, is in the west neighbourhood and passes the feature table filters."""
    defaults = {
        "municipality": "Barcelona",
        "has_lift": "True",
        "status": "good",
        "price": 1000.0,
        **WEST,
    }
    return make_listing(code, day, **defaults | columns)


def make_square_neighbourhood(unit_id: int, name: str, min_lon: int) -> dict:
    """Build the boundary row for a one-degree square neighbourhood starting at longitude ``min_lon``."""
    ring = [
        [min_lon, 0],
        [min_lon + 1, 0],
        [min_lon + 1, 1],
        [min_lon, 1],
        [min_lon, 0],
    ]
    geometry = json.dumps({"type": "Polygon", "coordinates": [ring]})
    return {"unit_id": unit_id, "tipus_ua": "BARRI", "nom": name, "geometry": geometry}


def make_incident_row(
    neighbourhood: str, year: str, month: int, count: int | None
) -> dict:
    """Build a monthly incident count row."""
    return {
        "nom_barri": neighbourhood,
        "nk_any": year,
        "mes_any": month,
        "numero_incidents_gub": count,
    }


def write_town_tables(landing_dir: Path, listings: list[dict]) -> str:
    """Write the listings and the boundary, income, incident and lookup tables to ``landing_dir``.

    The west neighbourhood has data for 2020 and 2021. The east has two income rows and a null incident count for 2020.
    """

    def make_income_row(neighbourhood: str, *yearly_metrics: tuple) -> dict:
        return {
            "neigh_name": neighbourhood,
            "info": [
                {"year": year, "pop": pop, "rfd": rfd}
                for year, pop, rfd in yearly_metrics
            ],
        }

    incident_rows = [
        make_incident_row("west", "2020", 1, 5),
        make_incident_row("west", " 2020.0", 1, 5),
        make_incident_row("west", "2020", 2, 5),
    ]
    incident_rows += [
        make_incident_row("west", "2021", 1, 1),
        make_incident_row("west", "2O21", 1, 9),
        make_incident_row("east", "2020", 1, None),
    ]
    income_rows = [make_income_row("west", (2015, 10, 99.9), (2016, 11, 101.0))]
    income_rows += [make_income_row("east", (2015, 20, 50.0), (2015, 21, 50.0))]
    append_landing_rows(landing_dir, "listings", listings)
    append_landing_rows(
        landing_dir,
        "boundaries",
        [
            make_square_neighbourhood(1, "west", 0),
            make_square_neighbourhood(2, "east", 1),
        ],
    )
    append_landing_rows(landing_dir, "incidents", incident_rows)
    append_landing_rows(landing_dir, "income", income_rows)
    append_landing_rows(
        landing_dir,
        "income_neighborhoods",
        [{"_id": str(i), "neighborhood": f"n{i}"} for i in range(4)],
    )
    append_landing_rows(landing_dir, "rent_neighborhoods", [{"_id": "0", "ne": "N0"}])
    append_landing_rows(
        landing_dir,
        "income_districts",
        [{"_id": "d", "district": "all", "neighborhood_id": ["0"]}],
    )
    append_landing_rows(landing_dir, "rent_districts", [])
    return str(landing_dir)
