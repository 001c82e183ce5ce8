import csv
import json
import logging

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dwellmark import cli
from dwellmark.ml.models import SHALLOW_TREE, SMALL_FOREST
from dwellmark.ml.registry import ModelVersions
from dwellmark.plans.features import Scope, build_feature_table, feature_table
from dwellmark.plans.formatted_zone import (
    FORMATTED_TABLES,
    build_formatted_zone,
    summarize_zone,
)
from dwellmark.plans.formatting import LISTING_COLUMNS, LOOKUP_COLUMNS
from dwellmark.plans.stages import Lake, PipelineRun
from dwellmark.queries.sql import load_statement
from dwellmark.sources.incident_csv import CSV_COLUMNS
from dwellmark.sources.landing import Landing
from dwellmark.sources.schemas import PLACE_LOOKUPS
from dwellmark.storage.tables import TableNotReady
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.town import EAST, home, write_town_tables


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def test_feature_table_applies_business_rules(spark, tmp_path, lake):
    listings = [
        home(1, floor="2.9", price=1000.9, neighborhood="portal's label"),
        home(2, floor="bj", status="Good", description="None"),
        home(2, floor="bj", status="Good", description="nan"),
        home(2, floor="bj", status="Good", description="differs in a dropped column"),
        home(3, floor="9", has_lift="None"),
        home(4, floor="50", municipality="barcelona"),
        home(5, "2019_12_28", floor="50"),
        home(6, price=9999999999.0, has_lift="False", status="renew", **EAST),
        home(7, "2021_01_02", **EAST),
        home(8, latitude=None),
        home(9, folder="tmp"),
    ]
    build_formatted_zone(
        Landing(spark, write_town_tables(tmp_path, listings)), lake.formatted
    )
    build_feature_table(lake.formatted, lake.exploitation)
    target = feature_table(lake.exploitation)
    columns = [
        "property_code",
        "price",
        "floor",
        "has_lift",
        "status",
        "neighborhood",
        "nof_incidents",
        "pop",
        "rfd",
    ]
    west = ("west", 10, 10, 99)
    east = [(6, None, 5, 0, 2, "east", None, pop, 50) for pop in (20, 21)]
    assert_rows_equal(
        target.read().select(columns),
        [(1, 1000, 2, 1, 3, *west), *[(2, 1000, 5, 1, None, *west)] * 2, *east],
    )

    parquet_columns = pq.read_schema(
        lake.formatted.table("listings").read().inputFiles()[0]
    ).names
    assert {*parquet_columns, "year"} == set(LISTING_COLUMNS)
    assert_rows_equal(
        lake.formatted.table("listings_skipped_folders").read(),
        [("tmp", "undated_folder", 1)],
    )
    assert_rows_equal(
        lake.formatted.table("listings_rejects").read().select("property_code"), [(9,)]
    )
    assert_rows_equal(
        lake.formatted.table("incidents_rejects").read().select("nk_any"), [("2O21",)]
    )

    build_feature_table(lake.formatted, lake.exploitation, Scope((2020,), "barcelona"))
    assert_rows_equal(target.read().select("property_code", "floor"), [(4, 50)])


def test_interrupted_zone_build_blocks_downstream_and_resumes_on_retry(
    spark, tmp_path, lake, failing_write
):
    landing = Landing(spark, write_town_tables(tmp_path, [home(1)]))
    zone = lake.formatted
    build_formatted_zone(landing, zone, "first")
    expected_summary = collect_sorted_tuples(summarize_zone(zone))
    with failing_write("income"):
        build_formatted_zone(landing, zone, "second")
    with pytest.raises(TableNotReady):
        build_feature_table(zone, lake.exploitation)
    build_formatted_zone(landing, zone, "second")
    assert [zone.table(name).version() for name in FORMATTED_TABLES] == [2, 2, 2, 2]
    assert collect_sorted_tuples(summarize_zone(zone)) == expected_summary


@pytest.mark.parametrize("stage", ["features", "train"])
def test_stage_raises_on_missing_input(spark, small_dir, lake, stage):
    with pytest.raises(TableNotReady):
        PipelineRun(Landing(spark, small_dir), lake).execute([stage])


def test_retry_after_failed_final_write_is_idempotent(
    spark, small_dir, lake, failing_write, caplog
):
    caplog.set_level(logging.INFO, "dwellmark")
    run = PipelineRun(
        Landing(spark, small_dir), lake, "nightly", grid=[SMALL_FOREST, SHALLOW_TREE]
    )
    with failing_write("sale_price_runs"):
        run.execute()
    run.execute()
    run.execute()
    summary = run.summary().first()
    registry = ModelVersions(lake.models)
    query_names = [
        *(f"formatted_{name}" for name in FORMATTED_TABLES),
        "price_feature_table",
    ]
    assert list(summary[:5]) == [
        len(connect_duckdb(small_dir).sql(load_statement(name))) for name in query_names
    ]
    assert summary.best_model == (
        "random_forest" if summary.rf_rmse < summary.dt_rmse else "decision_tree"
    )
    assert (summary.recorded_runs, registry.latest(), registry.current()) == (1, 1, 1)
    assert feature_table(lake.exploitation).version() == 1
    for event in (
        "format started",
        "features ended",
        "train failed",
        "train is already finished",
    ):
        assert f"run nightly: stage {event}" in caplog.text


def write_source_files(tables_dir, output_dir):
    """Write the landing tables in their original source file formats."""

    def read_rows(name):
        return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()

    def write_json(name, content):
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_text(
            json.dumps(content, ensure_ascii=False, indent=1).replace("NaN", "null")
        )

    listings = pq.read_table(f"{tables_dir}/listings.parquet")
    for name in listings["folder"].unique().to_pylist():
        (output_dir / "listings" / name).mkdir(parents=True)
        snapshot = listings.filter(pc.field("folder") == name).drop(
            ["folder", "landed_at"]
        )
        pq.write_table(snapshot, output_dir / "listings" / name / "part.parquet")
    for name in PLACE_LOOKUPS:
        write_json(f"{name}.json", read_rows(name))
    income_records = [
        {
            **row,
            "neigh_name ": row["neigh_name"],
            "info": [e and {**e, "RFD": e["rfd"]} for e in row["info"] or []],
        }
        for row in read_rows("income")
    ]
    write_json("income/all.json", income_records)
    features = [
        {
            "id": row["unit_id"],
            "properties": {"TIPUS_UA": row["tipus_ua"], "NOM": row["nom"]},
            "geometry": json.loads(row["geometry"] or "null"),
        }
        for row in read_rows("boundaries")
    ]
    write_json(
        "boundaries.geojson", {"type": "FeatureCollection", "features": features[::-1]}
    )
    (output_dir / "incidents").mkdir()
    (output_dir / "incidents" / "empty file.csv").touch()
    incident_rows = read_rows("incidents")
    for style, rows in (("older", incident_rows[::2]), ("newer", incident_rows[1::2])):
        with open(
            output_dir / "incidents" / f"{style} é.csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            writer = csv.DictWriter(file, sorted(CSV_COLUMNS, reverse=style == "older"))
            writer.writerows(
                [
                    {
                        name: getattr(column, style)
                        for name, column in CSV_COLUMNS.items()
                    },
                    *rows,
                ]
            )


def test_cli_builds_same_tables_from_raw_source_files(spark, small_dir, tmp_path, lake):
    write_source_files(small_dir, tmp_path)
    for stage in ("format", "features"):
        cli.main(
            [
                "run",
                "--landing",
                str(tmp_path),
                "--lake",
                str(tmp_path / "lake"),
                "--stage",
                stage,
            ]
        )
    assert_matches_sql(
        feature_table(lake.exploitation).read(),
        load_statement("price_feature_table"),
        small_dir,
    )
    lookups_df = lake.formatted.table("lookups").read().select(*LOOKUP_COLUMNS)
    assert_matches_sql(lookups_df, load_statement("formatted_lookups"), small_dir)
    for name in ("income", "incidents"):
        assert_matches_sql(
            lake.formatted.table(name).read(),
            load_statement(f"formatted_{name}"),
            small_dir,
        )
    assert_matches_sql(
        summarize_zone(lake.formatted),
        load_statement("formatted_zone_build"),
        small_dir,
    )
    for name, reason in (
        ("incidents", "unusable_year"),
        ("listings", "undated_folder"),
    ):
        assert_rows_equal(
            lake.formatted.table(f"{name}_rejects").read().select("reason").distinct(),
            [(reason,)],
        )
    skipped_df = lake.formatted.table("incidents_skipped_files").read()
    assert_rows_equal(
        skipped_df.select("entry", "reason"), [("empty file.csv", "header")]
    )


def test_queries_can_be_listed_and_exported(spark, small_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
    cli.main(
        [
            "query",
            "district_hierarchy",
            "--landing",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        load_statement("district_hierarchy"),
        small_dir,
    )


def test_formatted_table_includes_extra_listing_columns(spark, tmp_path, lake):
    snapshot_dir = tmp_path / "portal" / "2020_03_14"
    snapshot_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"propertyCode": [1, 1], "priceByArea": ["10", "11"]}),
        snapshot_dir / "part.parquet",
    )
    path_args = [
        "--landing",
        write_town_tables(tmp_path, []),
        "--lake",
        str(tmp_path / "lake"),
    ]
    source_args = [
        "--source",
        f"listings={snapshot_dir.parent}",
        "--extra-listing-columns",
        "price_by_area int",
    ]
    cli.main(["run", "--stage", "format", *path_args, *source_args])
    assert_rows_equal(
        lake.formatted.table("listings")
        .read()
        .select("property_code", "price_by_area"),
        [(1, 10), (1, 11)],
    )


def test_undeclared_columns_are_reported_and_kept_on_request(spark, tmp_path, lake):
    for day, price_by_area in (("2020_03_07", 10), ("2020_03_14", 10.5)):
        (tmp_path / "portal" / day).mkdir(parents=True)
        columns = {
            "propertyCode": [1],
            "priceByArea": [price_by_area],
            "seenAt": pa.array([7], pa.timestamp("ns")),
        }
        pq.write_table(pa.table(columns), tmp_path / "portal" / day / "part.parquet")
    path_args = [
        "--landing",
        write_town_tables(tmp_path, []),
        "--lake",
        str(tmp_path / "lake"),
    ]
    cli.main(
        [
            "run",
            "--stage",
            "format",
            *path_args,
            "--source",
            f"listings={tmp_path}/portal",
            "--keep-undeclared",
        ]
    )
    assert_rows_equal(
        lake.formatted.table("listings").read().select("priceByArea", "seenAt"),
        [(10.0, 7), (10.5, 7)],
    )
    undeclared_df = lake.formatted.table("listings_undeclared_columns").read()
    assert_rows_equal(
        undeclared_df.groupBy("column_name").count(),
        [("priceByArea", 2), ("seenAt", 2)],
    )


def test_cli_refresh_stream_compact_and_show(spark, tmp_path, lake, capsys):
    landing_args = [
        "--landing",
        write_town_tables(tmp_path, [home(123), home(456, "2021_01_02")]),
    ]
    lake_args = ["--lake", str(tmp_path / "lake")]
    cli.main(["refresh", "--years", "2021", *landing_args, *lake_args])
    assert_rows_equal(
        feature_table(lake.exploitation).read().select("property_code"), [(456,)]
    )
    cli.main(["stream", "listings", *landing_args, *lake_args])
    for command in ("compact", "show"):
        cli.main([command, "live/listings", *lake_args])
    assert "123|2020_03_14_listings" in capsys.readouterr().out
