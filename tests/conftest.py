import os
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellmark.session import session_builder
from dwellmark.sources.schemas import SCHEMAS
from dwellmark.storage.files import Journal
from dwellmark.storage.tables import Zone

pytest.register_assert_rewrite("tests.support")

_NON_NULLABLE_COLUMNS = {
    "property_code",
    "folder",
    "landed_at",
    "_id",
    "file_id",
    "file_name",
    "unit_id",
    "parcel_id",
}
# Sources that allow duplicate rows, mapped to the columns in which about a third of the rows share one value.
_SKEWED_COLUMNS = {
    "listings": ["latitude", "longitude", "external_reference"],
    "listing_documents": ["_id"],
    "incidents": ["codi_incident", "nom_barri"],
    "income": [],
}


def _sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory):
    """Return a folder of sample tables with injected nulls, duplicates and data skew."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        row_count = len(table)
        duplicate_indices = rng.integers(
            row_count, size=row_count // 2 if name in _SKEWED_COLUMNS else 0
        )
        columns = []
        for column in table.column_names:
            indices = np.concatenate([np.arange(row_count), duplicate_indices])
            if column in _SKEWED_COLUMNS.get(name, ()):
                indices[row_count + len(duplicate_indices) // 10 :] = 0
            null_mask = rng.random(len(indices)) < (
                0 if column in _NON_NULLABLE_COLUMNS else 0.02
            )
            columns.append(table[column].take(pa.array(indices, mask=null_mask)))
        pq.write_table(
            pa.table(columns, table.column_names), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and adaptive coalescing of shuffle partitions."""
    monkeypatch.setattr("dwellmark.operators.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("dwellmark.operators.nearest_polygon.MAX_BROADCAST_POLYGONS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def failing_write(monkeypatch):
    """Within ``with failing_write(table_name):``, the table writes its data files but fails to commit."""

    @contextmanager
    def inject_commit_failure(table_name):
        original_add = Journal.add

        def failing_add(journal, version, entry):
            if journal.folder.endswith(f"/{table_name}/_versions"):
                raise OSError("made-up outage")
            original_add(journal, version, entry)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up outage"
        ):
            patch.setattr(Journal, "add", failing_add)
            yield

    return inject_commit_failure
