"""Explicit schemas for all job inputs and outputs. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

Columns = dict[str, str]

ARRIVAL: Columns = {"seq": "bigint", "ingest_ts": "timestamp"}

RAW_LINE: Columns = ARRIVAL | {"topic": "string", "raw_text": "string"}

TOPIC_MESSAGE: Columns = ARRIVAL | {"message_key": "string", "body": "string"}

# All message types share one wide schema; fields that do not apply to a type are null.
RECORD_FIELDS: Columns = {
    "message_id": "int",
    "mmsi": "bigint",
    "repeat_indicator": "int",
    "latitude": "double",
    "longitude": "double",
    "sog": "double",
    "cog": "double",
    "true_heading": "int",
    "nav_status": "int",
    "rate_of_turn_raw": "int",
    "position_accuracy": "int",
    "utc_second": "int",
    "maneuver_indicator": "int",
    "raim_flag": "boolean",
    "imo_number": "bigint",
    "call_sign": "string",
    "vessel_name": "string",
    "ship_type": "int",
    "dimension_to_bow": "int",
    "dimension_to_stern": "int",
    "dimension_to_port": "int",
    "dimension_to_starboard": "int",
    "position_fix_type": "int",
    "eta_month": "int",
    "eta_day": "int",
    "eta_hour": "int",
    "eta_minute": "int",
    "draught": "double",
    "destination": "string",
    "dte_flag": "boolean",
    "cs_unit": "boolean",
    "display_flag": "boolean",
    "dsc_flag": "boolean",
    "band_flag": "boolean",
    "message22_flag": "boolean",
    "assigned_mode": "boolean",
    "part_number": "int",
    "vendor_id": "string",
    "gnss_position_status": "boolean",
    "received_timestamp": "bigint",
    "source_station": "string",
    "source_topic": "string",
}

# Published in JSON, but not stored in Parquet.
EXTRA_FIELDS: Columns = {
    "dac": "int",
    "fid": "int",
    "data_bits": "string",
    "safety_text": "string",
    "type_of_aids_to_nav": "int",
    "off_position": "boolean",
}

# Added by pairing, validation and payload decoding.
DERIVED_FIELDS: Columns = {
    "type24_joined": "boolean",
    "record_quality": "string",
    "violations": "array<string>",
    "asm_data_json": "string",
    "asm_dac": "int",
    "asm_fid": "int",
}

STORED_RECORD: Columns = ARRIVAL | RECORD_FIELDS | DERIVED_FIELDS

DIMENSIONS = (
    "dimension_to_bow",
    "dimension_to_stern",
    "dimension_to_port",
    "dimension_to_starboard",
)

GOLD_POSITION: Columns = {
    "mmsi": "bigint",
    "event_ts": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "sog": "double",
    "cog": "double",
    "true_heading": "int",
    "nav_status": "int",
    "source_station": "string",
    "updated_ts": "timestamp",
}

_COASTAL_FIELDS = (
    "message_id",
    "mmsi",
    "latitude",
    "longitude",
    "sog",
    "cog",
    "received_timestamp",
)

TABLES: dict[str, Columns] = {
    "raw_lines": RAW_LINE,
    "ais_records": ARRIVAL | RECORD_FIELDS | EXTRA_FIELDS,
    "coastal_records": ARRIVAL
    | {name: RECORD_FIELDS[name] for name in _COASTAL_FIELDS},
    "ingest_feed": TOPIC_MESSAGE,
    "gold_positions": GOLD_POSITION,
    "dead_letters": ARRIVAL | {"body": "string"},
    "vessel_registry": {
        "entry_id": "bigint",
        "mmsi": "bigint",
        "valid_from": "timestamp",
        "imo_number": "bigint",
        "call_sign": "string",
        "vessel_name": "string",
        "ship_class": "string",
        "flag_state": "string",
        "fleet_name": "string",
        "length_m": "int",
        "remarks": "string",
    },
    "stations": {
        "station_id": "string",
        "provider": "string",
        "station_kind": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "harbours": {
        "harbour_id": "bigint",
        "harbour_code": "string",
        "harbour_name": "string",
        "latitude": "double",
        "longitude": "double",
        "outline": "array<struct<latitude: double, longitude: double>>",
    },
    "rule_enums": {
        "entry_no": "bigint",
        "rule_set": "string",
        "enum_key": "string",
        "code_text": "string",
        "code_label": "string",
    },
    "rule_ranges": {
        "rule_id": "bigint",
        "field_name": "string",
        "message_ids": "array<int>",
        "min_value": "double",
        "max_value": "double",
        "reserved_values": "array<double>",
        "allow_null": "boolean",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_column_types(df: DataFrame) -> Columns:
    """Return a mapping of column names to data types."""
    return dict(df.dtypes)


def build_typed_projection(columns: Columns, expressions: dict[str, str]) -> list[str]:
    """Build a select list that casts SQL ``expressions`` to the declared types, using null for missing columns."""
    return [
        f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast exactly the declared columns in order, filling any missing from ``df`` with null."""
    return df.selectExpr(
        *build_typed_projection(columns, {name: f"`{name}`" for name in df.columns})
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.range(0).selectExpr(*build_typed_projection(columns, {})).limit(0)
