"""Run the stages, a refresh, a stream, a saved model or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dwellmark.ml.dataset import BY_LISTING, SPLIT_RULES
from dwellmark.ml.registry import SALE_PRICE_MODEL, ModelVersions
from dwellmark.plans.features import CITY_SCOPE, Scope, feature_table
from dwellmark.plans.formatted_zone import new_run_id
from dwellmark.plans.refresh import refresh_feature_table
from dwellmark.plans.restatement import restate_feature_table
from dwellmark.plans.stages import STAGES, Lake, PipelineRun
from dwellmark.plans.training import score_features
from dwellmark.queries import (
    ingest,
    market,
    models,
    places,
    quality,
    stages,
    streams,
    upkeep,
)
from dwellmark.session import session_builder
from dwellmark.sources.landing import Landing
from dwellmark.sources.schemas import SCHEMAS
from dwellmark.storage.merges import read_current_rows, compact_table
from dwellmark.storage.tables import Zone
from dwellmark.streaming import documents, incidents, listings
from dwellmark.streaming.feeds import Feed

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (stages, ingest, upkeep, quality, places, market, models, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    listings.FORMATTED_LISTINGS: listings.follow_formatted_listings,
    listings.MONTHLY_PRICES: listings.follow_monthly_prices,
    listings.PRICE_CUTS: listings.follow_price_cuts,
    listings.MARKET_SPELLS: listings.follow_market_spells,
    incidents.INCIDENT_TOTALS: incidents.follow_incident_totals,
    documents.ENRICHED_DOCUMENTS: documents.follow_enriched_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dwellmark").setLevel(logging.INFO)
    arguments.handler(session_builder().getOrCreate(), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake.at(spark, arguments.lake)
    run_id = arguments.run_id or new_run_id()
    run = PipelineRun(
        _build_landing(spark, arguments),
        lake,
        run_id,
        _build_scope(arguments),
        split_rule=arguments.split,
    )
    run.execute(arguments.stage or STAGES)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    landing = _build_landing(spark, arguments)
    lake = Lake.at(spark, arguments.lake)
    refresh_feature_table(
        landing, lake.formatted, lake.exploitation, _build_scope(arguments)
    )


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    landing = _build_landing(spark, arguments)
    lake = Lake.at(spark, arguments.lake)
    restate_feature_table(
        landing, lake.formatted, lake.exploitation, _build_scope(arguments)
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    zone = Lake.at(spark, arguments.lake).exploitation
    score_features(
        feature_table(zone).read(), *_resolve_model_version(spark, arguments), zone
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    zone = Zone(spark, f"{arguments.lake}/live")
    feed = Feed(
        _build_landing(spark, arguments),
        zone,
        arguments.files_per_batch,
        arguments.interval,
    )
    if arguments.name == listings.SCORED_LISTINGS:
        stream = listings.stream_scored_listings(
            feed, *_resolve_model_version(spark, arguments), _build_scope(arguments)
        )
    else:
        stream = STREAMS[arguments.name](feed)
    stream.awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.name](spark, arguments.landing), arguments)


def _show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        read_current_rows(Zone(spark, arguments.lake).table(arguments.table)), arguments
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    compact_table(Zone(spark, arguments.lake).table(arguments.table))


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Zone(spark, arguments.lake).table(arguments.table).unused_folders():
        print(folder)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show()


def _build_landing(spark: SparkSession, arguments: argparse.Namespace) -> Landing:
    return Landing(
        spark,
        arguments.landing,
        locations=dict(arguments.source),
        skip_broken=not arguments.strict,
        extra_listing_columns=arguments.extra_listing_columns,
        keep_undeclared=arguments.keep_undeclared,
    )


def _build_scope(arguments: argparse.Namespace) -> Scope:
    return Scope(tuple(arguments.years), arguments.municipality)


def _resolve_model_version(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[ModelVersions, int]:
    versions = ModelVersions(Lake.at(spark, arguments.lake).models, arguments.model)
    return versions, arguments.version or versions.current() or versions.latest()


def _source_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name from {', '.join(SCHEMAS)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    landing, sources, lake, scope, model, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    landing.add_argument(
        "--landing", required=True, help="folder that holds the landed sources"
    )
    sources.add_argument(
        "--source",
        action="append",
        default=[],
        type=_source_location,
        metavar="NAME=PATH",
        help="a source that lies elsewhere; may be repeated",
    )
    sources.add_argument(
        "--strict", action="store_true", help="fail on a broken file, not skip it"
    )
    sources.add_argument(
        "--extra-listing-columns",
        default="",
        help="more columns to keep, e.g. 'url string'",
    )
    sources.add_argument(
        "--keep-undeclared",
        action="store_true",
        help="keep all columns of the snapshot folders",
    )
    lake.add_argument(
        "--lake", required=True, help="folder for the stored tables and models"
    )
    scope.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=CITY_SCOPE.years,
        help="years of the feature table",
    )
    scope.add_argument(
        "--municipality", default=CITY_SCOPE.municipality, help="its municipality"
    )
    model.add_argument(
        "--model", default=SALE_PRICE_MODEL, help="name of the saved model"
    )
    model.add_argument(
        "--version", type=int, help="its version; by default the current one"
    )
    output.add_argument(
        "--output", help="new folder for all rows as Parquet; without it 20 are shown"
    )

    parser = argparse.ArgumentParser(prog="dwellmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_command(
        "run", _run, "format, build features and train", landing, sources, lake, scope
    )
    run.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="only this stage; may be repeated",
    )
    run.add_argument(
        "--run-id", help="name of the run; give it again to resume the run"
    )
    run.add_argument(
        "--split",
        choices=SPLIT_RULES,
        default=BY_LISTING,
        help="what is held out for testing",
    )
    add_command(
        "restate",
        _restate,
        "apply later income and incident files to the features",
        landing,
        sources,
        lake,
        scope,
    )
    add_command(
        "refresh",
        _refresh,
        "take in newly landed listings",
        landing,
        sources,
        lake,
        scope,
    )
    add_command(
        "score", _score, "score the feature table with a saved model", lake, model
    )
    stream = add_command(
        "stream", _stream, "keep a table current", landing, sources, lake, scope, model
    )
    stream.add_argument("name", choices=[*STREAMS, listings.SCORED_LISTINGS])
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files that one batch takes"
    )
    query = add_command("query", _query, "run a ready-made query", landing, output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    show = add_command("show", _show, "show or export a stored table", lake, output)
    show.add_argument("table", help="its path in the lake, e.g. formatted/listings")
    compact = add_command(
        "compact",
        _compact,
        "merge the small files of a table that is not being written",
        lake,
    )
    compact.add_argument("table", help="its path in the lake, e.g. live/listings")
    unused = add_command(
        "unused",
        _unused,
        "list the superseded folders of a table, which may be expired",
        lake,
    )
    unused.add_argument("table", help="its path in the lake")
    subparsers.add_parser("queries", help="list the ready-made queries")
    return parser
