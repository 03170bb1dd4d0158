"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# Source trips have no primary key. Vendor, timestamps and route are the closest natural key.
TRIP_NATURAL_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

MEASURES = ("trip_distance", "fare_amount", "total_amount")

PERIOD: Schema = {"year": "int", "month": "int"}

AMOUNTS: Schema = {
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

CHARGES = tuple(name for name in AMOUNTS if name != "total_amount")

# The 19 columns of a published trip record.
TRIP: Schema = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "int",
    **AMOUNTS,
}

# The current landing file schema, declared for streaming reads, which cannot infer it.
LANDING: Schema = {
    "file_name": "string",
    **TRIP,
    "vendorid": "int",
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
    "payment_type": "bigint",
}

BRONZE: Schema = {
    **TRIP,
    "ingestion_timestamp": "timestamp_ntz",
    "source_file": "string",
    **PERIOD,
}

FACT: Schema = {
    "trip_id": "bigint",
    "vendor_id": "bigint",
    "pickup_time": "timestamp_ntz",
    "dropoff_time": "timestamp_ntz",
    "total_time_travel": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "rate_code_id": "int",
    "store_fwd_bool": "boolean",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "int",
    **AMOUNTS,
    **PERIOD,
}

# Location is a role-playing dimension: the fact table references it through <role>_location_id.
LOCATION_ROLES = ("pickup", "dropoff")

LOCATION_ATTRIBUTES: Schema = {
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

LOCATION: Schema = {"location_id": "int", **LOCATION_ATTRIBUTES}

FILE_LINES: Schema = {"line_no": "bigint", "line_text": "string"}

STORED_OBJECTS: Schema = {
    "object_path": "string",
    "size_bytes": "bigint",
    "created_at": "timestamp_ntz",
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
