"""An archive of full raw listing rows, partitioned by year so that each year can be backfilled separately."""

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, named_columns
from dwellmark.plans.formatting import filter_dated_listings
from dwellmark.storage.tables import Table, Zone


def listing_archive(zone: Zone) -> Table:
    """Return the zone's listing archive table."""
    return zone.table("listing_archive", partition_by="year")


def create_archive(zone: Zone, listings: DataFrame, load_no: int) -> None:
    """Create the archive from ``listings``, overwriting any existing data."""
    listing_archive(zone).overwrite(_with_load_metadata(listings, load_no))


def append_listings_to_archive(zone: Zone, listings: DataFrame, load_no: int) -> None:
    """Append ``listings`` to the archive without deduplicating."""
    listing_archive(zone).append(_with_load_metadata(listings, load_no))


def backfill_year(zone: Zone, listings: DataFrame, year: int, load_no: int) -> None:
    """Overwrite the ``year`` partition with the matching rows from ``listings``. Idempotent."""
    year_listings = listings.filter(f"startswith(folder, '{year:04d}')")
    listing_archive(zone).replace_partitions(
        _with_load_metadata(year_listings, load_no), [year]
    )


def summarize_archive(zone: Zone) -> DataFrame:
    """Count the archive's rows, distinct listings and distinct folders per year and load."""
    by_year_and_load = listing_archive(zone).read().groupBy("year", "load_no")
    return by_year_and_load.agg(
        *named_columns(
            n_rows="count(*)",
            listings="count(DISTINCT property_code)",
            folders="count(DISTINCT folder)",
        )
    )


def _with_load_metadata(listings: DataFrame, load_no: int) -> DataFrame:
    enriched_df = assign(
        filter_dated_listings(listings),
        year="year(snapshot_date)",
        load_no=str(load_no),
    )
    return enriched_df.drop("snapshot_date")
