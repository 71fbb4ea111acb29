"""DuckDB SQL equivalents of the queries in ``vessels``."""

from wakeline.plans.records_sql import (
    EFFECTIVE_REGISTRY_ENTRIES,
    VALID_EVENT_TIME,
    IMO_CHECK_DIGIT,
    IS_POSITION_REPORT,
    VALID_MMSI,
    WEATHER_MEASUREMENTS,
)


def great_circle_km(from_prefix: str, to_prefix: str) -> str:
    """Return SQL for the haversine distance in km between two positions, given their column name prefixes."""
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({to_prefix}latitude - {from_prefix}latitude) / 2), 2)
        + cos(radians({from_prefix}latitude)) * cos(radians({to_prefix}latitude))
        * pow(sin(radians({to_prefix}longitude - {from_prefix}longitude) / 2), 2))))"""


def _ascii_upper_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def _normalize_text_sql(expr: str) -> str:
    return f"regexp_replace({_ascii_upper_sql(expr)}, '[^A-Z0-9]', '', 'g')"


_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
VALID_POSITION = f"{IS_POSITION_REPORT} AND {VALID_MMSI} AND {_VALID_COORDINATES} AND {VALID_EVENT_TIME}"

FIXES = f"""
SELECT mmsi, to_timestamp(received_timestamp) AS event_ts, seq, latitude, longitude,
       if(sog BETWEEN 0 AND 102.2 AND NOT (message_id = 27 AND sog = 63), sog, NULL) AS sog,
       if(cog BETWEEN 0 AND 359.9, cog, NULL) AS cog
FROM ais_records
WHERE {VALID_POSITION}
QUALIFY row_number() OVER (PARTITION BY mmsi, received_timestamp ORDER BY ingest_ts, seq) = 1
"""

_STEPS_CTES = f"""
fixes AS (SELECT *, epoch_ms(event_ts) // 1000 AS t FROM ({FIXES})),
steps AS (
    SELECT *, t - before_t AS seconds, {great_circle_km("before_", "")} AS km, km / 1.852 / (seconds / 3600) AS knots,
           km > 2 AND knots > 102.2 AS jump
    FROM (SELECT *, lag(t) OVER w AS before_t, lag(latitude) OVER w AS before_latitude,
                 lag(longitude) OVER w AS before_longitude
          FROM fixes WINDOW w AS (PARTITION BY mmsi ORDER BY t)))
"""

SEGMENTS = f"""
WITH {_STEPS_CTES}
SELECT mmsi, CAST(segment AS INT) AS segment_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS fix_count, sum(if(seconds < 1800, km, 0)) AS distance_km, avg(sog) AS mean_sog, max(sog) AS max_sog
FROM (SELECT *, sum(if(seconds < 1800, 0, 1)) OVER (PARTITION BY mmsi ORDER BY t) AS segment FROM steps)
GROUP BY ALL
"""

JUMPS = f"""
WITH {_STEPS_CTES}
SELECT mmsi, event_ts, to_timestamp(before_t) AS previous_ts, latitude, longitude, km AS distance_km,
       knots AS implied_knots
FROM steps WHERE jump
"""

DARK_GAPS = f"""
WITH {_STEPS_CTES}
SELECT mmsi, to_timestamp(before_t) AS gap_start, event_ts AS gap_end, seconds AS gap_seconds,
       before_latitude AS start_latitude, before_longitude AS start_longitude,
       latitude AS end_latitude, longitude AS end_longitude, km AS distance_km
FROM steps WHERE seconds >= 7200
"""

GRID_POSITIONS = f"""
WITH {_STEPS_CTES},
ticks AS (SELECT *, unnest(range(before_t // 600 * 600 + 600, t, 600)) AS tick FROM steps WHERE seconds < 1800),
placed AS (
    SELECT *, (tick - before_t) / seconds AS share, longitude - before_longitude AS turn,
           before_longitude + (turn + if(turn > 180, -360, if(turn < -180, 360, 0))) * share AS east
    FROM ticks)
SELECT mmsi, event_ts AS grid_ts, latitude, longitude, false AS interpolated FROM fixes WHERE t % 600 = 0
UNION ALL
SELECT mmsi, to_timestamp(tick), before_latitude + (latitude - before_latitude) * share,
       east + if(east > 180, -360, if(east < -180, 360, 0)), true
FROM placed
"""

_PORT_CALLS_CTES = f"""
{_STEPS_CTES},
edges AS (
    SELECT harbour_id, unnest(outline) AS a, unnest(outline[2:] || outline[1:1]) AS b
    FROM harbours
    WHERE len(outline) >= 3 AND len(list_filter(outline, lambda p: p.latitude IS NULL OR p.longitude IS NULL)) = 0),
inside AS (
    SELECT seq, harbour_id
    FROM fixes JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
    WHERE a.longitude + (latitude - a.latitude) * (b.longitude - a.longitude) / (b.latitude - a.latitude) > longitude
    GROUP BY ALL HAVING count(*) % 2 = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY t)
              - row_number() OVER (PARTITION BY mmsi, harbour_id ORDER BY t) AS run
    FROM fixes LEFT JOIN (SELECT seq, min(harbour_id) AS harbour_id FROM inside GROUP BY seq) USING (seq)),
calls AS (
    SELECT mmsi, min(event_ts) AS arrival_ts, max(event_ts) AS departure_ts, harbour_id,
           max(t) - min(t) AS stay_seconds, count(*) AS fix_count
    FROM runs WHERE harbour_id IS NOT NULL
    GROUP BY mmsi, harbour_id, run HAVING stay_seconds >= 600)
"""

PORT_CALLS = f"WITH {_PORT_CALLS_CTES} SELECT * FROM calls"

LEGS = f"""
WITH {_PORT_CALLS_CTES},
legs AS (
    SELECT mmsi, departure_ts, lead(arrival_ts) OVER w AS reached, harbour_id AS from_harbour_id,
           lead(harbour_id) OVER w AS to_harbour_id
    FROM calls WINDOW w AS (PARTITION BY mmsi ORDER BY arrival_ts))
SELECT legs.mmsi, departure_ts, reached AS arrival_ts, from_harbour_id, to_harbour_id,
       CAST(sum(seconds) AS BIGINT) AS passage_seconds, count(*) + 1 AS fix_count, max(seconds) AS longest_gap_seconds,
       sum(if(jump, 0, km)) AS sailed_km
FROM legs JOIN steps ON steps.mmsi = legs.mmsi AND event_ts > departure_ts AND event_ts <= reached
WHERE from_harbour_id != to_harbour_id
GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
WITH years AS (
    SELECT *, year(make_timestamp(received_timestamp * 1000000)) + unnest([-1, 0, 1]) AS eta_year
    FROM ais_records
    WHERE message_id = 5 AND {VALID_EVENT_TIME} AND eta_hour BETWEEN 0 AND 23 AND eta_minute BETWEEN 0 AND 59),
reports AS (
    SELECT *, epoch_ms(try(make_timestamp(eta_year, eta_month, eta_day, eta_hour, eta_minute, 0))) // 1000 AS expected,
           to_timestamp(received_timestamp) AS reported_ts
    FROM years)
SELECT legs.mmsi, departure_ts, arrival_ts, to_harbour_id, destination, reported_ts,
       to_timestamp(expected) AS expected_ts, epoch_ms(arrival_ts) // 1000 - expected AS delay_seconds
FROM ({LEGS}) legs
LEFT JOIN reports
     ON reports.mmsi = legs.mmsi AND expected IS NOT NULL AND reported_ts >= departure_ts AND reported_ts < arrival_ts
QUALIFY row_number() OVER (PARTITION BY legs.mmsi, departure_ts
    ORDER BY reported_ts DESC, ingest_ts DESC, seq DESC, abs(expected - received_timestamp), expected) = 1
"""

ENCOUNTERS = f"""
WITH moving AS (SELECT *, epoch_ms(event_ts) // 1000 AS t FROM ({FIXES}) WHERE sog >= 1),
contacts AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.t, b.t) AS t, {great_circle_km("a.", "b.")} AS km
    FROM moving a JOIN moving b ON b.t BETWEEN a.t - 60 AND a.t + 60)
SELECT mmsi_a, mmsi_b, CAST(make_timestamp(t * 1000000) AS DATE) AS contact_date, count(*) AS contact_count,
       to_timestamp(min(t)) AS first_ts, to_timestamp(max(t)) AS last_ts, min(km) AS min_distance_km
FROM contacts WHERE mmsi_a < mmsi_b AND km <= 0.5
GROUP BY ALL
"""

DENSITY_GRID = f"""
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INT) AS cell_y,
       CAST(floor(longitude * cells_per_degree) AS INT) AS cell_x,
       count(*) AS fix_count, count(DISTINCT mmsi) AS vessel_count, avg(sog) AS mean_sog
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM ({FIXES}))
GROUP BY ALL
"""

FLEET_DAYS = f"""
WITH {_STEPS_CTES}
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS event_date, fleet_name, ship_class,
       count(DISTINCT steps.mmsi) AS vessel_count, count(*) AS fix_count,
       sum(if(seconds < 1800 AND NOT jump, km, 0)) AS distance_km,
       CAST(sum(if(seconds < 1800 AND NOT jump AND sog >= 0.5, seconds, 0)) AS BIGINT) AS moving_seconds
FROM steps JOIN ({EFFECTIVE_REGISTRY_ENTRIES}) USING (seq)
GROUP BY ALL
"""

VESSEL_STATES = f"""
WITH newest AS (SELECT * FROM ({FIXES}) QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY event_ts DESC) = 1),
details AS (
    SELECT mmsi, last(vessel_name ORDER BY ingest_ts, seq) FILTER (vessel_name != '') AS vessel_name,
           last(ship_type ORDER BY ingest_ts, seq) FILTER (ship_type IS NOT NULL) AS ship_type,
           last(destination ORDER BY ingest_ts, seq) FILTER (destination != '') AS destination
    FROM ais_records GROUP BY mmsi)
SELECT mmsi, event_ts, latitude, longitude, sog, cog, vessel_name, ship_type, destination
FROM newest JOIN details USING (mmsi)
"""

HOURLY_WEATHER = f"""
WITH reports AS (
    SELECT w.*, received_timestamp, to_timestamp(received_timestamp // 3600 * 3600) AS hour_start
    FROM ({WEATHER_MEASUREMENTS}) w JOIN ais_records USING (seq)
    WHERE w.mmsi IS NOT NULL AND {VALID_EVENT_TIME}
    QUALIFY row_number() OVER (PARTITION BY w.mmsi, received_timestamp ORDER BY ingest_ts, seq) = 1),
sectors AS (
    SELECT mmsi, hour_start, wind_direction // 45 AS sector FROM reports WHERE wind_direction < 360
    GROUP BY mmsi, hour_start, sector
    QUALIFY row_number() OVER (PARTITION BY mmsi, hour_start ORDER BY count(*) DESC, sector) = 1)
SELECT mmsi, hour_start, count(*) AS report_count, avg(wind_speed) AS mean_wind_speed, max(wind_gust) AS max_wind_gust,
       min(air_temp) AS min_air_temp, max(air_temp) AS max_air_temp, max(wave_height) AS max_wave_height,
       arg_max(air_pressure, received_timestamp) AS last_air_pressure, min(sector) AS wind_sector
FROM reports LEFT JOIN sectors USING (mmsi, hour_start)
GROUP BY ALL
"""

DESTINATION_HARBOURS = f"""
WITH typed AS (
    SELECT destination, {_normalize_text_sql("split_part(destination, '>', -1)")} AS cleaned, count(*) AS report_count
    FROM ais_records WHERE message_id = 5 AND destination IS NOT NULL GROUP BY ALL),
names AS (SELECT harbour_id, {_normalize_text_sql("harbour_name")} AS name, {_normalize_text_sql("harbour_code")} AS code FROM harbours)
SELECT typed.*, harbour_id, CAST(if(cleaned = code, 0, levenshtein(cleaned, name)) AS INT) AS edit_distance
FROM typed LEFT JOIN names ON length(cleaned) >= 3 AND (cleaned = code OR levenshtein(cleaned, name) <= 2)
QUALIFY row_number() OVER (PARTITION BY destination ORDER BY edit_distance, harbour_id) = 1
"""

IMO_AUDIT = f"""
SELECT imo_number, {IMO_CHECK_DIGIT} AS expected_digit, coalesce(expected_digit = imo_number % 10, false) AS is_valid,
       count(*) AS report_count, count(DISTINCT mmsi) AS mmsi_count
FROM ais_records WHERE message_id = 5 AND imo_number > 0
GROUP BY imo_number
"""

STATIC_VERSIONS = f"""
WITH reports AS (
    SELECT mmsi, to_timestamp(received_timestamp) AS event_ts,
           struct_pack(imo_number, call_sign, vessel_name, ship_type, destination, draught) AS details
    FROM ais_records WHERE message_id = 5 AND {VALID_MMSI} AND {VALID_EVENT_TIME}
    QUALIFY row_number() OVER (PARTITION BY mmsi, received_timestamp ORDER BY ingest_ts DESC, seq DESC) = 1),
marked AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY mmsi ORDER BY event_ts) AS changed FROM reports),
versions AS (
    SELECT mmsi, CAST(version_no AS INT) AS version_no, details, min(event_ts) AS valid_from, count(*) AS report_count
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY mmsi ORDER BY event_ts) AS version_no FROM marked)
    GROUP BY ALL)
SELECT mmsi, version_no, valid_from, lead(valid_from) OVER (PARTITION BY mmsi ORDER BY version_no) AS valid_to,
       details.*, report_count
FROM versions
"""

REGISTRY_FINDINGS = f"""
WITH latest AS (
    SELECT r.*, entry_id FROM ais_records r JOIN ({EFFECTIVE_REGISTRY_ENTRIES}) USING (seq)
    WHERE message_id = 5 AND r.mmsi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.mmsi ORDER BY ingest_ts DESC, seq DESC) = 1),
compared AS (
    SELECT DISTINCT r.mmsi, unnest(['NAME', 'CALL_SIGN', 'IMO']) AS finding, seq, entry_id,
           unnest([r.vessel_name, r.call_sign, CAST(nullif(r.imo_number, 0) AS VARCHAR)]) AS reported_value,
           unnest([v.vessel_name, v.call_sign, CAST(nullif(v.imo_number, 0) AS VARCHAR)]) AS registry_value
    FROM latest r JOIN vessel_registry v USING (entry_id))
SELECT * FROM compared
WHERE nullif(trim({_ascii_upper_sql("reported_value")}, ' '), '') != nullif(trim({_ascii_upper_sql("registry_value")}, ' '), '')
UNION ALL
SELECT mmsi, 'UNREGISTERED', seq, NULL, NULL, NULL FROM latest WHERE entry_id IS NULL
"""

HARBOUR_HOURS = f"""
WITH {_PORT_CALLS_CTES},
observed AS (
    SELECT epoch_ms(min(ingest_ts)) // 3600000 AS first_hour, epoch_ms(max(ingest_ts)) // 3600000 AS last_hour
    FROM ais_records),
stays AS (
    SELECT *, epoch_ms(arrival_ts) // 3600000 AS came, epoch_ms(departure_ts) // 3600000 AS went,
           arrival_ts = (SELECT min(event_ts) FROM fixes WHERE mmsi = own.mmsi) AS from_start,
           departure_ts = (SELECT max(event_ts) FROM fixes WHERE mmsi = own.mmsi) AS to_end,
           (SELECT count(*) FROM calls WHERE harbour_id = own.harbour_id
            AND arrival_ts <= own.arrival_ts AND departure_ts > own.arrival_ts) AS present
    FROM calls AS own),
hours AS (
    SELECT *, unnest(list_distinct([came, went] || range(greatest(came, first_hour), least(went, last_hour) + 1))) AS h
    FROM stays, observed)
SELECT harbour_id, to_timestamp(h * 3600) AS hour_start,
       count(*) FILTER (h = came AND NOT from_start) AS arrivals,
       count(*) FILTER (h = went AND NOT to_end) AS departures,
       count(*) FILTER (h = came AND from_start) AS first_heard, count(*) FILTER (h = went AND to_end) AS last_heard,
       count(*) FILTER (h > came) AS vessels_before,
       greatest(vessels_before, max(present) FILTER (h = came)) AS peak_vessels
FROM hours GROUP BY harbour_id, h
"""

WAITING_TIMES = f"""
WITH {_PORT_CALLS_CTES},
approaches AS (
    SELECT *, lag(departure_ts) OVER w AS left_ts, lag(harbour_id) OVER w AS left_id
    FROM calls WINDOW w AS (PARTITION BY mmsi ORDER BY arrival_ts)),
under_way AS (
    SELECT a.mmsi, arrival_ts, t, sog, seconds,
           {great_circle_km("steps.", "goal.")} AS km_to_go, {great_circle_km("steps.", "origin.")} AS km_gone,
           max(if(km_to_go > 30 AND jump IS NOT true, t, 0)) OVER (PARTITION BY a.mmsi, arrival_ts) AS last_away
    FROM approaches AS a
    JOIN steps ON steps.mmsi = a.mmsi AND coalesce(event_ts > left_ts, true) AND event_ts < arrival_ts
    JOIN harbours AS goal ON goal.harbour_id = a.harbour_id
    LEFT JOIN harbours AS origin ON origin.harbour_id = left_id),
waits AS (
    SELECT mmsi, arrival_ts,
           sum(if(sog < 0.5 AND seconds < 1800 AND km_to_go <= least(30, km_gone) AND t > last_away,
                  seconds, 0)) AS waited
    FROM under_way GROUP BY ALL)
SELECT harbour_id, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS arrival_date,
       count(*) AS call_count, count(waited) AS passage_count, count(*) FILTER (waited > 0) AS waiting_count,
       avg(waited) AS mean_wait_seconds, CAST(max(waited) AS BIGINT) AS max_wait_seconds
FROM calls LEFT JOIN waits USING (mmsi, arrival_ts) GROUP BY ALL
"""

OFF_POSITION_INTERVALS = f"""
WITH reports AS (
    SELECT mmsi, received_timestamp AS t, off_position, struct_pack(latitude, longitude) AS place
    FROM ais_records
    WHERE message_id = 21 AND off_position IS NOT NULL AND {VALID_MMSI} AND {_VALID_COORDINATES} AND {VALID_EVENT_TIME}
    QUALIFY row_number() OVER (PARTITION BY mmsi, received_timestamp ORDER BY ingest_ts, seq) = 1),
spells AS (
    SELECT mmsi, min(t) FILTER (off_position) AS since, max(t) AS until, count(*) FILTER (off_position) AS report_count,
           any_value(place) FILTER (NOT off_position) AS moored, arg_max(place, t) AS adrift
    FROM (SELECT *, sum(if(off_position, 0, 1)) OVER (PARTITION BY mmsi ORDER BY t) AS moorings FROM reports)
    GROUP BY mmsi, moorings)
SELECT mmsi, to_timestamp(since) AS start_ts, to_timestamp(until) AS end_ts, report_count,
       {great_circle_km("moored.", "adrift.")} AS drift_km
FROM spells WHERE report_count > 0
"""

IDENTITY_VOTES = f"""
WITH stated AS (
    SELECT mmsi, ingest_ts, coalesce(CAST(received_timestamp AS HUGEINT) * 1000000, epoch_us(ingest_ts)) AS micros,
           unnest(['vessel_name', 'call_sign', 'imo_number', 'ship_type']) AS field_name,
           unnest([{_ascii_upper_sql("trim(vessel_name, ' ')")}, {_ascii_upper_sql("trim(call_sign, ' ')")},
                   CAST(nullif(imo_number, 0) AS TEXT), CAST(nullif(ship_type, 0) AS TEXT)]) AS value
    FROM ais_records WHERE {VALID_MMSI}),
tallies AS (
    SELECT mmsi, field_name, value, count(DISTINCT micros) AS votes, max(ingest_ts) AS latest
    FROM stated WHERE value != '' GROUP BY ALL)
SELECT mmsi, field_name, value, CAST(sum(votes) OVER w AS BIGINT) AS report_count, count(*) OVER w AS variant_count,
       votes / sum(votes) OVER w AS agreement
FROM tallies WINDOW w AS (PARTITION BY mmsi, field_name)
QUALIFY row_number() OVER (PARTITION BY mmsi, field_name ORDER BY votes DESC, latest DESC, value DESC) = 1
"""

GAP_CAUSES = f"""
WITH {_STEPS_CTES}
SELECT mmsi, to_timestamp(before_t) AS gap_start, event_ts AS gap_end, km AS distance_km, witness_count,
       CASE WHEN last_sog < 0.5 AND km <= 2 THEN 'LAID_UP'
            WHEN witness_count = 0 THEN 'NO_COVERAGE' ELSE 'SWITCHED_OFF' END AS cause
FROM (SELECT *, (SELECT sog FROM fixes WHERE mmsi = steps.mmsi AND t = before_t) AS last_sog,
             (SELECT count(DISTINCT mmsi) FROM fixes
              WHERE mmsi != steps.mmsi AND t // 3600 = before_t // 3600 + 1
                AND floor(latitude * 4) = floor(before_latitude * 4)
                AND floor(longitude * 4) = floor(before_longitude * 4)) AS witness_count
      FROM steps WHERE seconds >= 7200)
"""
