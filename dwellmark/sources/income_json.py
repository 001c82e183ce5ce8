"""Parser for income JSON files: arrays of neighbourhood records, each with a list of yearly metrics."""

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from dwellmark.functions.json_values import (
    as_double,
    as_integer,
    as_text,
    try_parse_json,
    build_strict_decoder,
)
from dwellmark.functions.sql import assign
from dwellmark.sources.deliveries import (
    FILE_COLUMNS,
    Delivery,
    has_extension,
    classify_files,
)
from dwellmark.sources.schemas import SCHEMAS
from dwellmark.storage.workspace import checkpoint

EXTENSION = ".json"


def parse_income_files(files: DataFrame, require_names: bool = True) -> Delivery:
    """Parse a files table once into records with the income source schema.

    A file is skipped unless it is a valid JSON array of objects, each with a name if ``require_names``
    is set. Other values of the wrong type become null, and unknown keys are ignored.
    """
    records_type = ArrayType(StructType.fromDDL(SCHEMAS["income"]))
    arrow_type = to_arrow_type(records_type)

    @arrow_udf(records_type)
    def parse_income_batch(bodies: pa.Array) -> pa.Array:
        decoder = build_strict_decoder()
        return pa.array(
            (
                _parse_records(try_parse_json(decoder, body.as_py(), list))
                for body in bodies
            ),
            arrow_type,
        )

    body = expr(f"if({has_extension(EXTENSION)}, make_valid_utf8(body), NULL)")
    error_reason = f"""CASE
        WHEN records IS NULL THEN 'not_a_json_array'
        WHEN {require_names} AND exists(records, r -> r.neigh_name IS NULL) THEN 'record_without_name'
    END"""
    parsed = checkpoint(
        assign(
            files.select(*FILE_COLUMNS, parse_income_batch(body).alias("records")),
            problem=error_reason,
        )
    )
    yearly_row_count = (
        "aggregate(records, 0L, (total, r) -> total + greatest(size(r.info), 0))"
    )
    return Delivery(
        parsed.where("problem IS NULL").selectExpr(
            "file_id", "landed_at", "inline(records)"
        ),
        classify_files(
            assign(parsed, n_rows=yearly_row_count, header_style="string(NULL)"),
            EXTENSION,
        ),
    )


def _parse_records(items: list | None) -> list[dict] | None:
    if items is None or not all(isinstance(item, dict) for item in items):
        return None
    return [
        {
            # The trailing space is part of the key in the source data.
            "neigh_name": as_text(item.get("neigh_name ")),
            "district_id": as_integer(item.get("district_id")),
            "district_name": as_text(item.get("district_name")),
            "info": (
                list(map(_parse_yearly_metrics, item["info"]))
                if isinstance(item.get("info"), list)
                else None
            ),
        }
        for item in items
    ]


def _parse_yearly_metrics(element: Any) -> dict:
    metrics = element if isinstance(element, dict) else {}
    return {
        "year": as_integer(metrics.get("year")),
        "pop": as_integer(metrics.get("pop")),
        "rfd": as_double(metrics.get("RFD")),
    }
