"""Check physical plans for scaling properties that results on small inputs cannot reveal."""

import re

import pytest
from pyspark.sql.functions import desc

from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import top_n_per_group
from dwellmark.plans.features import CITY_SCOPE
from dwellmark.plans.refresh import find_new_listings
from dwellmark.plans.sketches import price_percentiles
from dwellmark.sources.documents import parse_typed_documents
from dwellmark.sources.incident_csv import parse_incident_files
from dwellmark.sources.income_json import parse_income_files
from dwellmark.sources.landing import Landing
from dwellmark.storage.merges import filter_by_keys
from dwellmark.storage.tables import Zone
from tests.support import get_physical_plan


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return isolated_session


@pytest.fixture
def landing(session, small_dir):
    return Landing(session, small_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(landing):
    plan = get_physical_plan(
        price_percentiles(CITY_SCOPE.select_landed(landing.read("listings")))
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "StringStartsWith(folder,2020)",
            "Barcelona",
            "GreaterThan(price,0.0)",
        )
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "folder",
        "price",
        "size",
        "municipality",
        "neighborhood",
    }


def test_downstream_filters_do_not_reparse_text(landing):
    documents_df = parse_typed_documents(landing.read("listing_documents")).filter(
        "price > 0 AND year = 2020"
    )
    assert get_physical_plan(documents_df).count("ArrowEvalPython") == 1
    incidents = parse_incident_files(landing.read_lines("incident_files"))
    for parsed in (incidents, parse_income_files(landing.read("income_files"))):
        for df in (parsed.records, parsed.skipped):
            assert not re.search("body|Python|split", get_physical_plan(df))


def test_incremental_batch_prunes_target_table_scans(session, landing, tmp_path):
    target = Zone(session, str(tmp_path)).table("listings", "year")
    listings_df = landing.read("listings")
    target.append(find_new_listings(listings_df, target))
    folder = listings_df.filter("folder LIKE '2020_03%'").first().folder
    plan = get_physical_plan(
        find_new_listings(listings_df.filter(f"folder = '{folder}'"), target)
    )
    assert (
        f"EqualTo(snapshot_date,{folder[:10].replace('_', '-')})" in plan
        and "year=2021" not in plan
    )
    plan = get_physical_plan(
        filter_by_keys(target.read(), session.range(5, 9).toDF("property_code"))
    )
    assert (
        "GreaterThanOrEqual(property_code,5),LessThanOrEqual(property_code,8)" in plan
    )


def test_top_n_applies_partial_limit_before_shuffle(session):
    df = session.range(1000).selectExpr("id % 2 AS g", "id")
    plan = get_physical_plan(top_n_per_group(df, ["g"], [desc("id")], 5))
    assert plan.index("Exchange") < plan.index("5, Partial")


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(session, monkeypatch):
    monkeypatch.setattr("dwellmark.operators.joins.MAX_BROADCAST_BYTES", 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    joined_df = skewed_df.join(
        materialize_lookup(skewed_df.groupBy("k").count()), "k", "left"
    )
    assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
