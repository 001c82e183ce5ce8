"""Declared schemas for all landing zone sources. Nothing is inferred from the data."""

SCHEMAS = {
    "listings": """
        property_code bigint, folder string, landed_at timestamp_ntz, price double, size double,
        rooms bigint, bathrooms bigint, num_photos bigint, distance string, floor string,
        exterior boolean, has_lift string, has_plan boolean, has_video boolean, status string,
        property_type string, municipality string, district string, neighborhood string,
        address string, latitude double, longitude double,
        detailed_type struct<typology: string, sub_typology: string>,
        suggested_texts struct<title: string, subtitle: string>,
        top_new_development boolean, new_development_finished boolean, parking_price double,
        external_reference string, description string""",
    "listing_documents": "_id string, doc string",
    "incidents": """
        codi_incident string, descripcio_incident string, codi_districte bigint,
        nom_districte string, codi_barri bigint, nom_barri string, nk_any string, mes_any int,
        nom_mes string, numero_incidents_gub bigint""",
    "incident_files": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "income_files": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "income": """
        neigh_name string, district_id bigint, district_name string,
        info array<struct<year: bigint, pop: bigint, rfd: double>>""",
    "boundaries": "unit_id bigint, tipus_ua string, nom string, geometry string",
    "parcels": "parcel_id bigint, nom string, epsg int, rings array<array<array<double>>>",
    "income_neighborhoods": """
        _id string, neighborhood string, neighborhood_name string,
        neighborhood_reconciled string""",
    "rent_neighborhoods": "_id string, ne string, ne_n string, ne_re string",
    "income_districts": """
        _id string, district string, district_name string, district_reconciled string,
        neighborhood_id array<string>""",
    "rent_districts": "_id string, di string, di_n string, di_re string, ne_id array<string>",
}

PLACE_LOOKUPS = (
    "income_neighborhoods",
    "rent_neighborhoods",
    "income_districts",
    "rent_districts",
)
# The lookups may also be delivered together in this folder, as JSON files with arbitrary names.
LOOKUP_FOLDER = "lookups"
COMBINED_LOOKUP_SCHEMA = ", ".join(
    dict.fromkeys(
        column.strip() for name in PLACE_LOOKUPS for column in SCHEMAS[name].split(",")
    )
)
