"""Parsers for schemaless collections, where each row has a storage key ``_id`` and a JSON object in ``doc``."""

from collections.abc import Mapping, Sequence
from json import JSONDecoder
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8

from dwellmark.functions.casts import parse_integer, parse_number
from dwellmark.functions.json_values import (
    try_parse_json,
    replace_lone_surrogates,
    build_strict_decoder,
    extract_raw_members,
)
from dwellmark.functions.missing import NULL_MARKERS, text_or_null
from dwellmark.functions.sql import literal, named_columns

# JSON has no NaN, so exporters write it as a string.
DOCUMENT_NULL_VALUES = (*NULL_MARKERS, "NaN")


class DocumentField(NamedTuple):
    """A column's source JSON key and SQL type: string, boolean, double, int or bigint."""

    key: str
    sql_type: str


# Maps listing columns to the portal's JSON keys.
LISTING_FIELDS = {
    "property_code": DocumentField("propertyCode", "bigint"),
    "folder": DocumentField("name", "string"),
    "year": DocumentField("year", "int"),
    "neighborhood": DocumentField("neighborhood", "string"),
    "municipality": DocumentField("municipality", "string"),
    "price": DocumentField("price", "double"),
    "size": DocumentField("size", "double"),
    "rooms": DocumentField("rooms", "bigint"),
    "floor": DocumentField("floor", "string"),
    "distance": DocumentField("distance", "string"),
    "exterior": DocumentField("exterior", "boolean"),
    "has_lift": DocumentField("hasLift", "string"),
    "status": DocumentField("status", "string"),
    "property_type": DocumentField("propertyType", "string"),
}


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that are not valid JSON objects, with the reason."""
    malformed_docs = _parse_documents(documents, keys=()).filter("texts IS NULL")
    return malformed_docs.selectExpr(
        "_id", "doc", "if(doc IS NULL, 'empty', 'not_a_json_object') AS reason"
    )


def parse_typed_documents(
    documents: DataFrame,
    fields: Mapping[str, DocumentField] = LISTING_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse valid documents into typed columns. Values that cannot be converted become null."""
    valid_docs = _parse_documents(
        documents, keys=[field.key for field in fields.values()]
    ).filter("texts IS NOT NULL")
    return valid_docs.select(
        *keep,
        *named_columns(**{name: _typed_value(field) for name, field in fields.items()}),
    )


def extract_document_contents(documents: DataFrame) -> DataFrame:
    """Return the ``_id``, all ``keys`` and normalized ``content`` of each valid document.

    ``content`` holds the non-missing ``(key, value)`` pairs sorted by key, so equivalent documents
    compare equal.
    """
    non_null_entries = f"filter(map_entries(texts), pair -> {text_or_null('pair.value', DOCUMENT_NULL_VALUES)} IS NOT NULL)"
    valid_docs = _parse_documents(documents).filter("texts IS NOT NULL")
    return valid_docs.select(
        "_id",
        *named_columns(
            keys="map_keys(texts)", content=f"sort_array({non_null_entries})"
        ),
    )


def _parse_documents(
    documents: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``texts`` map for the given keys (default: all) and a ``flags`` array of those with boolean values.

    Strings are decoded, JSON null becomes SQL null, and other values keep their raw JSON text.
    ``texts`` is null for a malformed document.
    """

    @arrow_udf("texts map<string, string>, flags array<string>")
    def parse_json_batch(docs: pa.Array) -> pa.Array:
        decoder = build_strict_decoder()
        fields = {
            "texts": pa.map_(pa.string(), pa.string()),
            "flags": pa.list_(pa.string()),
        }
        return pa.array(
            [_decode_json_fields(decoder, doc, keys) for doc in docs.to_pylist()],
            pa.struct(fields),
        )

    # Wrap the UDF in a generator so that a downstream filter on its result cannot evaluate it twice.
    return documents.select(
        "*", inline(array(parse_json_batch(make_valid_utf8("doc"))))
    )


def _decode_json_fields(
    decoder: JSONDecoder, doc: str | None, keys: Sequence[str] | None
) -> tuple[dict | None, list[str]]:
    parsed = try_parse_json(decoder, doc, dict)
    if parsed is None:
        return None, []
    text_by_key = {}
    boolean_keys = []
    raw_members = None
    for key in parsed if keys is None else keys:
        value = parsed.get(key)
        if isinstance(value, bool):
            boolean_keys.append(replace_lone_surrogates(key))
            value = "true" if value else "false"
        elif isinstance(value, (dict, list)):
            raw_members = raw_members or extract_raw_members(decoder, doc)
            value = raw_members[key]
        text_by_key[replace_lone_surrogates(key)] = value and replace_lone_surrogates(
            value
        )
    return text_by_key, boolean_keys


def _typed_value(field: DocumentField) -> str:
    text = f"texts[{literal(field.key)}]"
    match field.sql_type:
        case "string":
            return text_or_null(text, DOCUMENT_NULL_VALUES)
        case "boolean":
            return f"if(array_contains(flags, {literal(field.key)}), {text} = 'true', NULL)"
        case "double":
            return parse_number(text)
        case _:
            return parse_integer(text, field.sql_type)
