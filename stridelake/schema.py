"""Schemas for the bronze table and the account and API traffic tables."""

from functools import reduce

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BRONZE_TABLE = "activity_detail_bronze"
LOAD_TIME = "upload_ts"
# Optional partition column for bronze folders: the UTC date of the load time.
LOAD_DATE = "dt"

# The top-level keys of an activity document, in the column order of the bronze table.
DOCUMENT_KEYS = """
    resource_state athlete id name distance moving_time elapsed_time total_elevation_gain type sport_type
    workout_type start_date start_date_local timezone utc_offset location_city location_state
    location_country achievement_count kudos_count comment_count athlete_count photo_count map trainer
    commute manual private visibility flagged gear_id start_latlng end_latlng average_speed max_speed
    has_heartrate heartrate_opt_out display_hide_heartrate_option elev_high elev_low upload_id
    upload_id_str external_id from_accepted_tag pr_count total_photo_count has_kudoed description calories
    perceived_exertion prefer_perceived_exertion segment_efforts splits_metric splits_standard laps gear
    photos stats_visibility hide_from_home device_name embed_token similar_activities available_zones
""".split()

# The keys stored as booleans. The API sends pr_count as a number, so that column stays null.
BOOLEAN_KEYS = """
    trainer commute manual private flagged has_heartrate heartrate_opt_out display_hide_heartrate_option
    from_accepted_tag pr_count has_kudoed hide_from_home
""".split()

_TYPES = {"resource_state": IntegerType(), LOAD_TIME: TimestampType()} | dict.fromkeys(
    BOOLEAN_KEYS, BooleanType()
)

# All other columns are strings: numbers, objects and arrays are stored as JSON text.
BRONZE_SCHEMA = StructType(
    [
        StructField(name, _TYPES.get(name, StringType()))
        for name in [*DOCUMENT_KEYS, LOAD_TIME]
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()
TEXT_COLUMNS = [field.name for field in BRONZE_SCHEMA if field.dataType == StringType()]


def override_schema(schema: StructType, **overrides: DataType) -> StructType:
    """Return ``schema`` with the given column types overridden, preserving order and appending new columns."""
    merged_types = {field.name: field.dataType for field in schema} | overrides
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    )


# Recovers the personal record count and the sensor values that the bronze schema loses.
CORRECTED_SCHEMA = override_schema(
    BRONZE_SCHEMA,
    pr_count=IntegerType(),
    average_heartrate=DoubleType(),
    max_heartrate=DoubleType(),
    average_watts=DoubleType(),
)


def table_schema(**column_types: str) -> StructType:
    """Build a schema from column names and type names. Unlike parsing DDL, this needs no active session."""
    return reduce(
        lambda schema, column: schema.add(*column), column_types.items(), StructType()
    )


TRAFFIC_TABLES = ("sync_runs", "list_responses", "detail_responses")
# Optional table of authentication attempts other than the one recorded in each run's own row.
EXTRA_SIGN_INS = "extra_sign_ins"

_CALLER_FIELDS = {"run_id": "long", "account_id": "long"}
_RESPONSE_FIELDS = {"fetched_at": "timestamp", "status": "integer", "body": "string"}

TABLE_SCHEMAS = {
    "accounts": table_schema(
        account_id="long",
        athlete_id="long",
        client_id="string",
        connected_at="timestamp",
        revoked_at="timestamp",
    ),
    "sync_runs": table_schema(
        **_CALLER_FIELDS,
        started_at="timestamp",
        per_page="integer",
        token_status="integer",
        token_body="string"
    ),
    "list_responses": table_schema(
        response_id="long", **_CALLER_FIELDS, page="integer", **_RESPONSE_FIELDS
    ),
    "detail_responses": table_schema(
        response_id="long", **_CALLER_FIELDS, activity_id="long", **_RESPONSE_FIELDS
    ),
    EXTRA_SIGN_INS: table_schema(
        response_id="long", **_CALLER_FIELDS, fetched_at="timestamp", status="integer"
    ),
    "client_quotas": table_schema(
        grant_id="long",
        client_id="string",
        per_quarter_hour="integer",
        per_day="integer",
    ),
    BRONZE_TABLE: BRONZE_SCHEMA,
}
