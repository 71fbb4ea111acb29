"""DuckDB SQL equivalents of the queries in ``records``."""

IS_POSITION_REPORT = "message_id IN (1, 2, 3, 18, 19, 27)"
VALID_EVENT_TIME = "received_timestamp BETWEEN 1 AND 253402300799"
VALID_MMSI = "mmsi BETWEEN 100000000 AND 999999999"


def _extract_bits_sql(first_bit: int, last_bit: int) -> str:
    return f"CAST('0b' || substr(data_bits, {first_bit + 1}, {last_bit - first_bit + 1}) AS INT)"


WEATHER_MEASUREMENTS = f"""
SELECT seq, mmsi,
       nullif({_extract_bits_sql(65, 71)}, 127) AS wind_speed,
       nullif({_extract_bits_sql(72, 78)}, 127) AS wind_gust,
       nullif({_extract_bits_sql(79, 87)}, 360) AS wind_direction,
       nullif({_extract_bits_sql(88, 96)}, 360) AS wind_gust_direction,
       nullif({_extract_bits_sql(98, 107)} - 1024 * {_extract_bits_sql(97, 97)}, -1024) / 10 AS air_temp,
       nullif({_extract_bits_sql(108, 114)}, 101) AS humidity,
       ({_extract_bits_sql(116, 124)} - 512 * {_extract_bits_sql(115, 115)}) / 10 AS dew_point,
       nullif({_extract_bits_sql(125, 133)}, 511) + 799 AS air_pressure,
       nullif({_extract_bits_sql(134, 135)}, 3) AS air_pressure_tendency,
       nullif({_extract_bits_sql(216, 223)}, 255) AS wave_height,
       nullif({_extract_bits_sql(224, 229)}, 63) AS wave_period,
       nullif({_extract_bits_sql(230, 238)}, 360) AS wave_direction,
       nullif({_extract_bits_sql(239, 246)}, 255) AS swell_height,
       nullif({_extract_bits_sql(247, 252)}, 63) AS swell_period,
       nullif({_extract_bits_sql(253, 261)}, 360) AS swell_direction,
       nullif({_extract_bits_sql(262, 265)}, 13) AS sea_state,
       nullif({_extract_bits_sql(266, 275)}, 601) / 10 AS water_temp,
       nullif({_extract_bits_sql(276, 278)}, 7) AS precipitation,
       nullif({_extract_bits_sql(279, 287)}, 511) / 10 AS salinity,
       nullif({_extract_bits_sql(288, 289)}, 3) AS ice
FROM ais_records
WHERE dac = 1 AND fid = 11 AND length(data_bits) >= 290 AND regexp_full_match(data_bits, '[01]*')
"""

# In a run of alternating parts, each within the pairing window of the last, every second part merges with the previous one.
_TYPE24_PARTS_CTES = """
linked AS (
    SELECT *, coalesce(mmsi, 0) AS vessel, lag(seq) OVER w AS seq_before, lead(seq) OVER w AS seq_after,
           epoch_us(lead(ingest_ts) OVER w) - epoch_us(ingest_ts) < 300000000 AS followed,
           coalesce((part_number = 0) != lag(part_number = 0) OVER w
                    AND epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER w) < 300000000, false) AS fits
    FROM ais_records WHERE part_number IS NOT NULL
    WINDOW w AS (PARTITION BY coalesce(mmsi, 0) ORDER BY ingest_ts, seq)),
chained AS (SELECT *, count_if(NOT fits) OVER (PARTITION BY vessel ORDER BY ingest_ts, seq) AS chain FROM linked),
halves AS (
    SELECT *, row_number() OVER (PARTITION BY vessel, chain ORDER BY ingest_ts, seq) % 2 = 0 AS merges FROM chained)
"""

PAIRED_RECORDS = f"""
WITH {_TYPE24_PARTS_CTES}
SELECT seq, false AS type24_joined, ingest_ts, message_id, mmsi, repeat_indicator, part_number, vessel_name, ship_type,
       call_sign, vendor_id, dimension_to_bow, dimension_to_stern, dimension_to_port, dimension_to_starboard,
       received_timestamp, source_station, source_topic
FROM ais_records
UNION ALL
SELECT h.seq, true, h.ingest_ts, 24, a.mmsi, a.repeat_indicator, NULL, a.vessel_name, b.ship_type,
       b.call_sign, b.vendor_id, b.dimension_to_bow, b.dimension_to_stern, b.dimension_to_port,
       b.dimension_to_starboard, coalesce(a.received_timestamp, b.received_timestamp),
       coalesce(a.source_station, b.source_station), coalesce(a.source_topic, b.source_topic)
FROM halves h
JOIN ais_records a ON a.seq = if(h.part_number = 0, h.seq, h.seq_before)
JOIN ais_records b ON b.seq = if(h.part_number = 0, h.seq_before, h.seq)
WHERE h.merges
"""

UNPAIRED_PARTS = f"""
WITH {_TYPE24_PARTS_CTES}
SELECT seq, ingest_ts, mmsi, part_number,
       CASE WHEN followed THEN 'REPLACED'
            WHEN (SELECT epoch_us(max(ingest_ts)) FROM ais_records) - epoch_us(ingest_ts) >= 300000000 THEN 'EXPIRED'
            ELSE 'PENDING' END AS fate,
       if(followed, seq_after, NULL) AS replaced_by
FROM halves
WHERE NOT merges AND seq NOT IN (SELECT seq_before FROM halves WHERE merges)
"""

EXPANDED_CODES = """
SELECT rule_set, enum_key, CAST(code AS INT) AS code, arg_max(code_label, entry_no) AS code_label
FROM (SELECT *, unnest(generate_series(TRY_CAST(split_part(code_text, '-', 1) AS INT),
                                       TRY_CAST(split_part(code_text, '-', 2) AS INT))) AS code
      FROM rule_enums WHERE regexp_full_match(code_text, '[0-9]+-[0-9]+')
      UNION ALL
      SELECT *, TRY_CAST(code_text AS INT) FROM rule_enums WHERE regexp_full_match(code_text, '[+-]?[0-9]+'))
WHERE code IS NOT NULL
GROUP BY ALL
"""

IMO_CHECK_DIGIT = """
if(imo_number <= 9999999,
   CAST((imo_number // 1000000 * 7 + imo_number // 100000 % 10 * 6 + imo_number // 10000 % 10 * 5
         + imo_number // 1000 % 10 * 4 + imo_number // 100 % 10 * 3 + imo_number // 10 % 10 * 2) % 10 AS INT), NULL)
"""


def _tagged_records_sql(rule_set: str) -> str:
    def is_unknown_code_sql(field: str) -> str:
        codes_query = f"SELECT code FROM ({EXPANDED_CODES}) WHERE rule_set = '{rule_set}' AND enum_key = '{field}'"
        return f"{field} IS NOT NULL AND {field} NOT IN ({codes_query})"

    speed_check = "if(NOT (sog BETWEEN 0 AND 102.2 OR sog = 102.3), 'SOG_RANGE', NULL)"
    utc_second_check = "if(utc_second NOT BETWEEN 0 AND 63, 'TIMESTAMP_RANGE', NULL)"
    nav_status_check = (
        f"if({is_unknown_code_sql('nav_status')}, 'NAV_STATUS_ENUM', NULL)"
    )
    ship_type_check = f"if({is_unknown_code_sql('ship_type')}, 'SHIP_TYPE_ENUM', NULL)"
    return f"""
    SELECT *, CASE WHEN regexp_matches(violations, 'MMSI_FORMAT|LAT_RANGE|LON_RANGE') THEN 'ERROR'
                   WHEN violations = '' THEN 'GOOD' ELSE 'WARN' END AS record_quality
    FROM (SELECT *, concat_ws(',',
        if(mmsi IS NULL OR NOT {VALID_MMSI}, 'MMSI_FORMAT', NULL),
        if(abs(latitude) > 90 AND NOT isnan(latitude), 'LAT_RANGE', NULL),
        if(abs(longitude) > 180 AND NOT isnan(longitude), 'LON_RANGE', NULL),
        {speed_check},
        if(NOT (cog BETWEEN 0 AND 359.9 OR cog = 360), 'COG_RANGE', NULL),
        if(NOT (true_heading BETWEEN 0 AND 359 OR true_heading = 511), 'HDG_RANGE', NULL),
        nullif(CASE
            WHEN message_id IN (1, 2, 3) THEN concat_ws(',',
                if(rate_of_turn_raw NOT BETWEEN -128 AND 127, 'ROT_RAW_RANGE', NULL), {nav_status_check},
                if({is_unknown_code_sql("maneuver_indicator")}, 'MANEUVER_ENUM', NULL), {utc_second_check})
            WHEN message_id = 5 THEN concat_ws(',',
                if(imo_number > 0 AND {IMO_CHECK_DIGIT} IS DISTINCT FROM imo_number % 10, 'IMO_CHECKSUM', NULL),
                if(draught NOT BETWEEN 0 AND 25.5, 'DRAUGHT_RANGE', NULL), {ship_type_check})
            WHEN message_id = 18 THEN concat_ws(',', {speed_check}, {utc_second_check})
            WHEN message_id = 19 OR (message_id = 24 AND part_number = 1) THEN {ship_type_check}
            WHEN message_id = 27 THEN {nav_status_check} END, '')) AS violations
        FROM ais_records)
    """


TAGGED_RECORDS = _tagged_records_sql("current")

RECORD_VIOLATIONS = f"SELECT seq, violations, record_quality FROM ({TAGGED_RECORDS})"

RETAGGED_RECORDS = f"""
SELECT seq, a.mmsi, a.message_id, a.violations AS old_violations, b.violations AS new_violations,
       a.record_quality AS old_quality, b.record_quality AS new_quality
FROM ({TAGGED_RECORDS}) a JOIN ({_tagged_records_sql("proposed")}) b USING (seq)
WHERE a.violations != b.violations
"""

CODE_LABELS = f"""
WITH codes AS (SELECT * FROM ({EXPANDED_CODES}) WHERE rule_set = 'current')
SELECT seq, n.code_label AS nav_status_label, s.code_label AS ship_type_label, m.code_label AS maneuver_indicator_label,
       a.code_label AS position_accuracy_label, f.code_label AS position_fix_type_label,
       CAST(list_count([nav_status, ship_type, maneuver_indicator, position_accuracy, position_fix_type])
            - list_count([n.code, s.code, m.code, a.code, f.code]) AS INT) AS unknown_codes
FROM ais_records
LEFT JOIN codes n ON n.enum_key = 'nav_status' AND n.code = nav_status
LEFT JOIN codes s ON s.enum_key = 'ship_type' AND s.code = ship_type
LEFT JOIN codes m ON m.enum_key = 'maneuver_indicator' AND m.code = maneuver_indicator
LEFT JOIN codes a ON a.enum_key = 'position_accuracy' AND a.code = position_accuracy
LEFT JOIN codes f ON f.enum_key = 'epfd_type' AND f.code = position_fix_type
"""

DEDUPLICATED_REPORTS = f"""
SELECT seq, ingest_ts, mmsi, received_timestamp, latitude, longitude, source_station,
       count(*) OVER w AS copies, count(DISTINCT source_station) OVER w AS station_count
FROM ais_records
WHERE {IS_POSITION_REPORT}
WINDOW w AS (PARTITION BY mmsi, received_timestamp, epoch_us(ingest_ts) // 30000000,
                          if(mmsi IS NULL OR received_timestamp IS NULL, seq, NULL))
QUALIFY row_number() OVER (w ORDER BY ingest_ts, seq) = 1
"""

EFFECTIVE_REGISTRY_ENTRIES = """
SELECT seq, r.mmsi, entry_id, v.vessel_name AS registry_name, ship_class, flag_state, fleet_name
FROM ais_records r
LEFT JOIN vessel_registry v ON v.mmsi = r.mmsi AND (valid_from IS NULL
     OR epoch_us(valid_from) <= coalesce(CAST(received_timestamp AS HUGEINT) * 1000000, epoch_us(ingest_ts)))
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY valid_from DESC NULLS LAST, entry_id DESC) = 1
"""
