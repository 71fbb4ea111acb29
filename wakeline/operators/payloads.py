"""Decode application-specific payloads of binary messages: weather and sea state, and route suggestions."""

from pyspark.sql import DataFrame

from wakeline.functions.bits import NumericField

# Weather payload fields (DAC 1, FID 11), with the raw sentinel values that mean "not available".
WEATHER_FIELDS = {
    "wind_speed": NumericField(65, 71, missing=127),
    "wind_gust": NumericField(72, 78, missing=127),
    "wind_direction": NumericField(79, 87, missing=360),
    "wind_gust_direction": NumericField(88, 96, missing=360),
    "air_temp": NumericField(97, 107, signed=True, divisor=10, missing=-1024),
    "humidity": NumericField(108, 114, missing=101),
    "dew_point": NumericField(115, 124, signed=True, divisor=10),
    "air_pressure": NumericField(125, 133, offset=799, missing=511),
    "air_pressure_tendency": NumericField(134, 135, missing=3),
    "wave_height": NumericField(216, 223, missing=255),
    "wave_period": NumericField(224, 229, missing=63),
    "wave_direction": NumericField(230, 238, missing=360),
    "swell_height": NumericField(239, 246, missing=255),
    "swell_period": NumericField(247, 252, missing=63),
    "swell_direction": NumericField(253, 261, missing=360),
    "sea_state": NumericField(262, 265, missing=13),
    "water_temp": NumericField(266, 275, divisor=10, missing=601),
    "precipitation": NumericField(276, 278, missing=7),
    "salinity": NumericField(279, 287, divisor=10, missing=511),
    "ice": NumericField(288, 289, missing=3),
}
# The only field decoded from a route suggestion (DAC 1, FID 28).
ROUTE_TYPE = NumericField(0, 9)


def _has_payload_sql(fid: int, last_bit: int) -> str:
    return f"dac = 1 AND fid = {fid} AND length(data_bits) > {last_bit} AND data_bits NOT RLIKE '[^01]'"


_IS_WEATHER = _has_payload_sql(11, max(field.last for field in WEATHER_FIELDS.values()))
_IS_ROUTE = _has_payload_sql(28, ROUTE_TYPE.last)


def _to_json_sql(asm_type: str, fields: dict[str, NumericField]) -> str:
    struct_args = ", ".join(
        f"'{name}', {field.value_in('data_bits')}" for name, field in fields.items()
    )
    return f"to_json(named_struct('asm_type', '{asm_type}', {struct_args}), map('ignoreNullFields', 'false'))"


def weather_reports(df: DataFrame) -> DataFrame:
    """Filter to records with a complete weather payload and add a column for each measurement."""
    measurement_exprs = (
        f"{field.value_in('data_bits')} AS {name}"
        for name, field in WEATHER_FIELDS.items()
    )
    return df.filter(_IS_WEATHER).selectExpr("*", *measurement_exprs)


def with_application_data(df: DataFrame) -> DataFrame:
    """Add application IDs and, for supported applications, the decoded payload as JSON. No records are dropped."""
    has_asm_data = "dac IS NOT NULL AND fid IS NOT NULL AND data_bits IS NOT NULL"
    weather = _to_json_sql("meteo", WEATHER_FIELDS)
    route = _to_json_sql("route_suggestion", {"route_type": ROUTE_TYPE})
    return df.selectExpr(
        "*",
        f"IF({has_asm_data}, dac, NULL) AS asm_dac",
        f"IF({has_asm_data}, fid, NULL) AS asm_fid",
        f"CASE WHEN {_IS_WEATHER} THEN 'meteo' WHEN {_IS_ROUTE} THEN 'route_suggestion' END AS asm_type",
        f"IF({_IS_ROUTE}, {ROUTE_TYPE.value_in('data_bits')}, NULL) AS route_type",
        f"CASE WHEN {_IS_WEATHER} THEN {weather} WHEN {_IS_ROUTE} THEN {route} END AS asm_data_json",
    )
