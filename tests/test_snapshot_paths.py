"""Test extracting the snapshot folder from the file path, which Spark evaluates for every row."""

import pyarrow as pa
import pyarrow.parquet as pq

from dwellmark.sources.snapshots import read_snapshots
from tests.support import assert_rows_equal, get_physical_plan


def test_extracts_folder_from_any_path_without_per_row_split(spark, tmp_path):
    folders = [
        "2020_03_14_listings",
        "2020_03_21 a+b",
        "2020_03_28+c",
        "2020_04_04_100%",
        "2020_04_11_%2F",
    ]
    for code, folder in enumerate([*folders, f"{folders[0]}/nested.parquet", "."]):
        (tmp_path / folder).mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"property_code": [code]}), tmp_path / folder / "part.parquet"
        )
    df = read_snapshots(
        spark, str(tmp_path), "property_code bigint, folder string"
    ).rows
    assert_rows_equal(df, list(enumerate(folders)))
    plan = get_physical_plan(df).lower()
    assert "split(" not in plan and "stringsplitsql(" not in plan
