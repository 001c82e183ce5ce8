import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from dwellmark.functions.projection import to_degrees
from dwellmark.queries.places import reproject_parcels
from tests.support import table, collect_sorted_tuples


def utm_by_integration(longitude, latitude, zone):
    """Compute the forward UTM projection by integrating the meridian arc up to a complex latitude."""
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))
    sin_lat = math.sin(math.radians(latitude))
    isometric_lat = (
        math.atanh(sin_lat)
        - e * math.atanh(e * sin_lat)
        + 1j * math.radians(longitude - (6 * zone - 183))
    )
    for _ in range(30):
        sin_lat = np.tanh(isometric_lat + e * np.arctanh(e * sin_lat))
    complex_lat = np.arcsin(sin_lat)
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc = (
        complex_lat
        / 2
        * np.sum(
            weights * (1 - (e * np.sin(complex_lat * (nodes + 1) / 2)) ** 2) ** -1.5
        )
    )
    position = 0.9996 * 6378137 * (1 - e * e) * arc
    return [500000 + position.imag, position.real]


@pytest.mark.parametrize("zone", [28, 30, 31, 38])
def test_reprojection_inverts_independent_forward_projection(spark, zone):
    points = [
        [6 * zone - 183 + lon_offset, lat]
        for lon_offset in (-4, 0, 0.8, 5.3)
        for lat in (0, 28.5, 41.39, 71)
    ]
    ring = [utm_by_integration(*point, zone) for point in points]
    rings_df = table(spark, "ring array<array<double>>", [(ring,)])
    [actual] = rings_df.selectExpr(to_degrees("ring", str(25800 + zone))).first()
    assert np.abs(np.array(actual) - points).max() < 1e-11


def test_parcel_vertices_round_trip_to_source_coordinates(spark, rough_dir):
    reprojected = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(reproject_parcels(spark, rough_dir))
    }
    for parcel in pq.read_table(f"{rough_dir}/parcels.parquet").to_pylist():
        if parcel["epsg"] not in (4326, *range(25828, 25839)):
            continue
        for ring_no, ring in enumerate(parcel["rings"] or []):
            for vertex_no, vertex in enumerate(ring):
                lon_lat = reprojected.pop((parcel["parcel_id"], ring_no, vertex_no))
                if parcel["epsg"] == 4326:
                    assert list(lon_lat) == vertex
                else:
                    assert utm_by_integration(
                        *lon_lat, parcel["epsg"] % 100
                    ) == pytest.approx(vertex, abs=1e-6)
    assert not reprojected
