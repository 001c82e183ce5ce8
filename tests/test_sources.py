"""Test the source readers. All corrupt files and malformed documents here are synthetic."""

import json
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from dwellmark.plans import collections, deliveries
from dwellmark.queries.ingest import zone_documents_export
from dwellmark.sources import boundaries
from dwellmark.sources.deliveries import CorruptInputError, split_into_lines
from dwellmark.sources.documents import parse_typed_documents, find_malformed_documents
from dwellmark.sources.incident_csv import find_malformed_lines, parse_incident_files
from dwellmark.sources.income_json import parse_income_files
from dwellmark.sources.landing import Landing
from dwellmark.storage.files import size_in_bytes
from tests.support import assert_rows_equal, source, table, collect_sorted_tuples

CSV_BODIES = [
    '﻿\r\n"Nom barri",Canal,NK Any,Número d\'incidents GUB\r\n"a, ""b""",x, 2015 ,+3\r\n\r\n"",,2016,many\r\n',
    "Numero_incidents_GUB,NK_Any,Nom_barri\n,2020, None \n,2020, None ",
    "NK_Any,Nom_barri\n2020,fine\n\n2020\n2020.0,x\n,x\n2020,x,",
    "NK_Any;Nom_barri\n2020;a",
    None,
    "",
    "NK_Any\n",
]
JSON_BODIES = [
    """[{"neigh_name ": "Gr\\u00e0cia", "district_id": "6", "district_name": 6, "other": [1], "info": [
        {"year": 2015, "pop": 10, "RFD": 100}, {"year": "2016", "pop": 1.5, "rfd": 9.5}, null, 7]},
       {"neigh_name ": "b", "info": []}, {"neigh_name ": "c", "info": {"year": 1}}, {"neigh_name ": ""}]""",
    " [] ",
    '[{"neigh_name ": "a", "info": [{"year": 2015}]}, {"neigh_name": "no space"}]',
    '[{"neigh_name ": 5}]',
    "[null]",
    '{"neigh_name ": "not in an array"}',
    '[{"neigh_name ": "cut", "info": [{"year": 2015}]}',
    "[] trailing",
    "<html>Too many requests</html>",
    None,
]


def files(spark, extension, bodies):
    names = [f"{i}{extension}" for i in range(len(bodies))] + [
        f"upper{extension.upper()}"
    ]
    rows = [
        {
            "file_id": i,
            "file_name": name,
            "landed_at": datetime(2023, 1, 1),
            "body": body,
        }
        for i, (name, body) in enumerate(zip(names, [*bodies, bodies[0]], strict=True))
    ]
    files_df = source(spark, "incident_files", rows)
    return split_into_lines(files_df) if extension == ".csv" else files_df


def make_documents_df(spark, *docs):
    return table(
        spark,
        "_id string, doc string",
        [d if isinstance(d, tuple) else ("k", d) for d in docs],
    )


def test_csv_columns_are_mapped_by_per_file_header(spark, zone):
    incidents_df = deliveries.ingest_incident_files(
        files(spark, ".csv", CSV_BODIES), zone
    )
    assert_rows_equal(
        incidents_df.select(
            "file_id", "nom_barri", "nk_any", "numero_incidents_gub", "mes_any"
        ),
        [
            (0, 'a, "b"', 2015, 3, None),
            (0, None, 2016, None, None),
            *[(1, " None ", 2020, None, None)] * 2,
        ],
    )
    skipped_df = (
        zone.table("incidents_skipped_files").read().select("file_id", "reason")
    )
    assert_rows_equal(
        skipped_df, [(2, "field_count"), (3, "header"), (4, "header"), (5, "header")]
    )


def test_malformed_csv_lines_are_reported_with_line_numbers(spark):
    third_file_errors = [
        (4, "field_count", "2020"),
        (5, "year", "2020.0,x"),
        (6, "year", ",x"),
        (7, "field_count", "2020,x,"),
    ]
    expected = [
        (0, 5, "count", '"",,2016,many'),
        *((2, *error) for error in third_file_errors),
    ]
    expected += [(file_id, 0, "header", None) for file_id in (3, 4, 5)]
    assert_rows_equal(find_malformed_lines(files(spark, ".csv", CSV_BODIES)), expected)


@pytest.fixture(params=["500", "128m"])
def csv_folder(request, spark, tmp_path):
    """Write the sample CSVs and two long files to a folder that Spark reads in many input splits or in one."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    long_body = "Mes_any,NK_Any\n" + "".join(f"{month},2020\n" for month in range(300))
    bodies = [
        *(body or "\n" * 2000 for body in CSV_BODIES),
        long_body,
        long_body + "\n" * 900 + "cut",
    ]
    for i, body in enumerate(bodies):
        (tmp_path / f"é +[{i}].csv").write_bytes(body.encode())
    return (
        Landing(
            session, "", dict.fromkeys(["incidents", "incident_files"], str(tmp_path))
        ),
        bodies,
    )


def test_csv_folder_parses_same_as_in_memory_bodies(spark, csv_folder):
    landing, bodies = csv_folder
    on_disk = landing.read_lines("incident_files")
    in_memory = files(spark, ".csv", bodies)
    assert_rows_equal(
        find_malformed_lines(on_disk).drop("file_id"),
        collect_sorted_tuples(find_malformed_lines(in_memory).drop("file_id")),
    )
    actual = parse_incident_files(on_disk)
    expected = parse_incident_files(in_memory)
    assert_rows_equal(
        actual.records.drop("file_id", "landed_at"),
        collect_sorted_tuples(expected.records.drop("file_id", "landed_at")),
    )
    assert_rows_equal(
        actual.skipped.select("entry"), [(f"é +[{i}].csv",) for i in (2, 3, 4, 5, 8)]
    )


def test_malformed_export_line_does_not_reject_whole_file(csv_folder):
    incidents_df, skipped_df, _ = csv_folder[0].load("incidents")
    sample_rows = [('a, "b"', " 2015 "), (None, "2016"), *[(" None ", "2020")] * 2]
    sample_rows += [("fine", "2020"), ("x", "2020.0"), ("x", None)]
    assert_rows_equal(
        incidents_df.select("nom_barri", "nk_any"), sample_rows + [(None, "2020")] * 600
    )
    skipped_lines = [
        (f"é +[{i}].csv:{line}", "field_count")
        for i, line in ((2, 4), (2, 7), (8, 1202))
    ]
    assert_rows_equal(
        skipped_df, skipped_lines + [(f"é +[{i}].csv", "header") for i in (3, 4, 5)]
    )


def test_long_quoted_field_is_not_truncated(spark, zone):
    text = 'a,"' * 50_000
    body = 'NK_Any,Nom_barri\n2020,"' + text.replace('"', '""') + '"'
    assert (
        deliveries.ingest_incident_files(files(spark, ".csv", [body]), zone)
        .first()
        .nom_barri
        == text
    )


def test_income_values_of_the_wrong_type_become_null(spark, zone):
    income_df = deliveries.ingest_income_files(files(spark, ".json", JSON_BODIES), zone)
    common_fields = (0, "Gràcia", None, None)
    assert_rows_equal(
        income_df.drop("landed_at"),
        [(*common_fields, 2020, 10, 100.0), *[(*common_fields, None, None, None)] * 3],
    )
    assert_rows_equal(
        zone.table("income_skipped_files").read().select("file_id"),
        [(i,) for i in range(2, 10)],
    )


def test_income_parser_allows_duplicate_keys_but_rejects_trailing_content(spark):
    bodies = [
        '[{"_id": 1, "_id": 2, "neigh_name ": "a", "neigh_name ": "b \\ud800"}]',
        '[{"neigh_name ": "a"}],"x":1',
    ]
    parsed = parse_income_files(files(spark, ".json", bodies))
    assert_rows_equal(parsed.records.select("neigh_name"), [("b �",)])
    assert_rows_equal(parsed.skipped, [(1, "1.json", "not_a_json_array")])


def test_large_income_file_is_not_skipped(spark):
    body_expr = f"""'[{{"neigh_name ": "a", "notes": "' || repeat(string(id), {140 * 2**20}) || '"}}]' AS body"""
    large_file_df = spark.range(1).selectExpr(
        "id AS file_id", "'huge.json' AS file_name", "NULL AS landed_at", body_expr
    )
    assert_rows_equal(
        parse_income_files(large_file_df).records.select("neigh_name"), [("a",)]
    )


def test_ingestion_log_includes_every_file(spark):
    log_df = deliveries.build_ingestion_log(
        files(spark, ".csv", CSV_BODIES), files(spark, ".json", JSON_BODIES)
    )
    skipped = ("skipped", 0, None)
    ignored = ("ignored", 0, None)
    incidents = [
        ("loaded", 2, "older"),
        ("loaded", 2, "newer"),
        *[skipped] * 4,
        ("loaded", 0, "newer"),
        ignored,
    ]
    income = [("loaded", 4, None), ("loaded", 0, None), *[skipped] * 8, ignored]
    assert [row[3:6] for row in collect_sorted_tuples(log_df)] == incidents + income


@pytest.mark.parametrize(
    ("ingest", "extension", "bodies"),
    [
        (deliveries.ingest_incident_files, ".csv", CSV_BODIES),
        (deliveries.ingest_income_files, ".json", JSON_BODIES),
    ],
)
def test_corrupt_file_raises_when_skipping_is_disabled(
    spark, zone, ingest, extension, bodies
):
    assert (
        ingest(files(spark, extension, bodies[:2]), zone, skip_broken=False).count()
        == 4
    )
    with pytest.raises(CorruptInputError, match=f"2{extension}"):
        ingest(files(spark, extension, bodies[:3]), zone, skip_broken=False)


def test_document_parser_casts_leniently_and_preserves_raw_text(spark):
    docs_df = make_documents_df(
        spark,
        '{"propertyCode": "7", "price": "1.5e3", "floor": 3.50, "distance": 1e1, "exterior": true}',
        '{"x": {"floor": "}", "y": [[1]]}, "propertyCode": 7.0, "price": "on request", "exterior": "true"}',
        '{"floor": "first", "floor": "\\u00e0 \\"b\\"", "distance": [1, {"a": 2.0}], "price": 12345678.0}',
        ' {"floor": "NaN", "distance": null, "price": "NaN", "PropertyCode": 1} ',
        "{}",
    )
    assert_rows_equal(
        parse_typed_documents(docs_df).select(
            "property_code", "price", "floor", "distance", "exterior"
        ),
        [
            (7, 1500.0, "3.50", "1e1", True),
            (None, 12345678.0, 'à "b"', '[1, {"a": 2.0}]', None),
            *[(None,) * 5] * 3,
        ],
    )


def test_fields_after_deeply_nested_value_are_parsed_exactly(spark):
    nested_json = "[" * 50 + '{"a": 1.0}' + "]" * 50
    docs_df = make_documents_df(
        spark, f'{{"distance": {nested_json}, "exterior": true, "floor": 3.50}}'
    )
    assert_rows_equal(
        parse_typed_documents(docs_df).select("distance", "exterior", "floor"),
        [(nested_json, True, "3.50")],
    )


def test_rejects_documents_that_are_not_valid_json_objects(spark):
    malformed = [
        None,
        "",
        "null",
        "3",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": {"b": 1}',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
    ]
    malformed += ['{"propertyCode":10},"price":5', '{"a": NaN}']
    assert parse_typed_documents(make_documents_df(spark, *malformed)).count() == 0
    assert_rows_equal(
        find_malformed_documents(make_documents_df(spark, "{}", *malformed)).select(
            "doc"
        ),
        [(doc,) for doc in malformed],
    )


def test_clean_collection_handles_unknown_fields(spark, zone):
    duplicates = [
        ("0", '{"a.b": 3, "A.B": "x", "never": null}'),
        ("0", '{"A.B": "x", "a.b": "3", "rare": "nan"}'),
    ]
    other_docs = [
        ("0", '{"a.b": 1, "rare": 1, "A.B": "w"}'),
        *((str(i), f'{{"a.b": {i}}}') for i in range(1, 8)),
    ]
    report_df = collections.clean_collection(
        make_documents_df(spark, *duplicates, *other_docs, ("8", "{}"), ("9", "{")),
        zone,
        "c",
    )
    field_stats = [
        ("a.b", 1, True),
        ("A.B", 8, True),
        ("rare", 9, False),
        ("never", 10, False),
    ]
    assert_rows_equal(
        report_df,
        [
            (field, 10, n_missing, is_retained, 9)
            for field, n_missing, is_retained in field_stats
        ],
    )
    cleaned_df = zone.table("c").read()
    assert cleaned_df.columns == ["_id", "A.B", "a.b_"]
    assert_rows_equal(
        cleaned_df,
        [
            ("0", "x", "3"),
            *((str(i), None, str(i)) for i in range(1, 8)),
            ("8", None, None),
        ],
    )
    assert_rows_equal(zone.table("c_rejects").read(), [("9", "{", "not_a_json_object")])


def test_listing_export_round_trips(spark, rough_dir):
    exported_df = zone_documents_export(spark, rough_dir).drop("doc")
    expected = []
    for row in (
        pq.read_table(f"{rough_dir}/listings.parquet").drop(["landed_at"]).to_pylist()
    ):
        row["field_count"] = sum(value is not None for value in row.values())
        row |= (row["detailed_type"] or {}) | (row["suggested_texts"] or {})
        expected.append(tuple(map(row.get, exported_df.columns)))
    assert_rows_equal(exported_df, expected, tolerance=0)


def test_export_collection_overwrites_unless_append_is_set(spark, zone):
    rows = [
        (math.nan, 'line\r\n"two"   🏠', None),
        (math.inf, "", {"x": None}),
        (None, None, None),
    ]
    df = table(spark, "n double, text string, s struct<x: int>", rows)
    for append in (False, False, True):
        collections.export_collection(df, zone, "c", append)
    assert_rows_equal(zone.table("c").read(), rows * 2)
    assert {'{"n":"Infinity","text":"","s":{}}', "{}"} < {
        row.doc for row in zone.table("c").read_lines().collect()
    }


@pytest.fixture(params=["plain", "mounted"])
def snapshot_folders(request, spark, tmp_path):
    """Return a landing directory as either a local path or a ViewFS mount that only Spark can open."""
    texts = pa.array([[("title", "t")]], pa.map_(pa.string(), pa.string()))
    nanos = pa.array([1], pa.timestamp("ns"))
    columns_by_file = {
        "2019_12_07 old+[1]%/a.parquet": {
            "propertyCode": ["1"],
            "price": ["10.5"],
            "hasLift": [True],
            "new": nanos,
        },
        "2020_01_04_x/a.parquet": {
            "property_code": [2],
            "rooms": [3.0],
            "detailedType": [{"subTypology": "s"}],
        },
        "2020_01_04_x/b.parquet": {
            "price": ["on request"],
            "property_code": [3],
            "suggestedTexts": texts,
        },
        "2020_01_04_x/deeper/a.parquet": {"property_code": [4]},
        "2020_01_05.parquet": {"property_code": [5]},
        "2021_02_30_x/a.parquet": {"property_code": [6]},
    }
    root = tmp_path / "listings"
    for name, columns in columns_by_file.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), root / name)
    snapshot_dir = root / "2020_01_04_x"
    (snapshot_dir / "notes.txt").write_text("finished")
    (snapshot_dir / "cut.parquet").write_bytes(
        (snapshot_dir / "a.parquet").read_bytes()[:-30]
    )
    (snapshot_dir / "empty.parquet").touch()
    # Corrupt a data page in the second row group, leaving the footer and first row group valid.
    pq.write_table(
        pa.table({"property_code": range(20_000)}),
        snapshot_dir / "pages.parquet",
        row_group_size=10_000,
    )
    page_offset = (
        pq.read_metadata(snapshot_dir / "pages.parquet")
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    with open(snapshot_dir / "pages.parquet", "r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 64)
    pq.write_table(
        pa.table({"property_code": pa.array([], pa.int64())}),
        snapshot_dir / "no rows.parquet",
    )
    if request.param == "plain":
        return str(tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.snapshots.link./landing", tmp_path.as_uri()
    )
    return "viewfs://snapshots/landing"


def test_snapshot_files_are_conformed_to_the_declared_schema(spark, snapshot_folders):
    listings_df, skipped_df, columns_df = Landing(spark, snapshot_folders).load(
        "listings"
    )
    assert listings_df.dtypes == source(spark, "listings", []).dtypes
    nested_fields = ("detailed_type.sub_typology", "suggested_texts.title")
    assert_rows_equal(
        listings_df.select(
            "property_code", "folder", "price", "rooms", "has_lift", *nested_fields
        ),
        [
            (1, "2019_12_07 old+[1]%", 10.5, None, "True", None, None),
            (2, "2020_01_04_x", None, 3, None, "s", None),
            (3, "2020_01_04_x", None, None, None, None, "t"),
            (6, "2021_02_30_x", None, None, None, None, None),
        ],
    )
    corrupt_files = [
        (f"2020_01_04_x/{name}.parquet", "unreadable_file")
        for name in ("cut", "empty", "pages")
    ]
    assert_rows_equal(skipped_df, [("2021_02_30_x", "undated_folder"), *corrupt_files])
    assert_rows_equal(
        columns_df.filter("NOT declared"), [("2019_12_07 old+[1]%", "new", False)]
    )
    with pytest.raises(CorruptInputError):
        Landing(spark, snapshot_folders, skip_broken=False).load("listings")


def test_schema_mismatch_or_missing_table_raises(spark, tmp_path):
    pq.write_table(pa.table({"_id": [1]}), tmp_path / "listing_documents.parquet")
    landing = Landing(spark, str(tmp_path))
    with pytest.raises(
        CorruptInputError, match="_id is bigint, not string; doc is absent"
    ):
        landing.check("listing_documents")
    with pytest.raises(FileNotFoundError):
        landing.read("income")


def test_projected_feature_collection_is_reprojected_to_lon_lat(spark, tmp_path):
    def make_boundaries_df(crs):
        ring = [[500000, 0], [500100, 0], [500100, 100], [500000, 0]]
        shapes = [
            {"type": "Polygon", "coordinates": [ring]},
            None,
            {"type": "Point", "coordinates": ring[0]},
        ]
        features = [
            {"properties": {"TIPUS_UA": "BARRI", "NOM": "à"}, "geometry": shape}
            for shape in shapes
        ]
        collection = {"crs": {"properties": {"name": crs}}, "features": features}
        (tmp_path / "boundaries.geojson").write_text(json.dumps(collection, indent=1))
        return Landing(spark, str(tmp_path)).read("boundaries")

    units_df = make_boundaries_df("urn:ogc:def:crs:EPSG::25831")
    summary_df = boundaries.describe_units(units_df).select(
        "unit_id", "nom", "min_longitude", "min_latitude"
    )
    assert_rows_equal(summary_df, [(1, "à", 3.0, 0.0)])
    assert_rows_equal(
        boundaries.units_without_polygon(units_df),
        [(2, "à", "no_geometry"), (3, "à", "not_a_polygon")],
    )
    with pytest.raises(PySparkException, match="unsupported coordinate system"):
        make_boundaries_df("EPSG:3857").collect()


def test_invalid_geometries_are_reported_and_excluded(spark):
    geometries = [
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]',
        '{"type": "Polygon", "coordinates": [[]]}',
        '{"type": "Polygon", "coordinates": [[[0], [1]]]}',
        '{"type": "MultiPolygon", "coordinates": [[[0, 0], [1, 0]]]}',
        '{"type": "MultiLineString", "coordinates": [[[0, 0], [1, 0]]]}',
    ]
    rows = [
        {"unit_id": i, "tipus_ua": "BARRI", "geometry": text}
        for i, text in enumerate(geometries)
    ]
    units_df = source(spark, "boundaries", rows)
    assert (
        boundaries.build_polygon_layer(units_df).count(),
        boundaries.units_without_polygon(units_df).count(),
    ) == (0, 5)


def test_export_collection_writes_compressed_files_of_bounded_size(spark, zone):
    df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "id", "repeat('a bright flat ', id % 20) AS description"
    )
    collections.export_collection(df, zone, "c")
    exported_df = collections.read_collection_with_text(zone, "c")
    count, uncompressed_bytes = exported_df.selectExpr(
        "count(*)", "sum(octet_length(doc))"
    ).first()
    assert size_in_bytes(spark, zone.table("c").path) < uncompressed_bytes / 3
    assert len(exported_df.inputFiles()) == 2
    assert count == 150_000 and df.exceptAll(exported_df.select("row.*")).isEmpty()
