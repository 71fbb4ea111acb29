"""DuckDB reference SQL for the queries in ``monitoring``."""

from wakeline.plans.records_sql import (
    VALID_EVENT_TIME,
    IS_POSITION_REPORT,
    TAGGED_RECORDS,
)
from wakeline.plans.vessels_sql import VALID_POSITION, great_circle_km

THROUGHPUT_WINDOWS = """
WITH seconds AS (
    SELECT topic, epoch_us(ingest_ts) // 1000000 AS t, count(*) AS lines, sum(coalesce(strlen(raw_text), 0)) AS bytes
    FROM raw_lines GROUP BY ALL)
SELECT topic, to_timestamp((t // 60 - back) * 60) AS window_start, CAST(sum(lines) AS BIGINT) AS line_count,
       CAST(sum(bytes) AS BIGINT) AS byte_count, sum(lines) / 300 AS lines_per_second, max(lines) AS peak_per_second
FROM (SELECT *, unnest(range(5)) AS back FROM seconds)
GROUP BY ALL
"""

STATION_SCORECARD = f"""
WITH heard AS (
    SELECT *, CAST(make_timestamp(epoch_us(ingest_ts)) AS DATE) AS ingest_date
    FROM ({TAGGED_RECORDS}) WHERE source_station IS NOT NULL),
commonest AS (
    SELECT source_station, ingest_date, violation
    FROM (SELECT *, unnest(list_distinct(string_split(violations, ','))) AS violation FROM heard WHERE violations != '')
    GROUP BY source_station, ingest_date, violation
    QUALIFY row_number() OVER (PARTITION BY source_station, ingest_date ORDER BY count(*) DESC, violation) = 1)
SELECT source_station, ingest_date, provider, count(*) AS record_count,
       count(*) FILTER (record_quality = 'GOOD') AS good_count,
       count(*) FILTER (record_quality = 'WARN') AS warn_count,
       count(*) FILTER (record_quality = 'ERROR') AS error_count,
       count(DISTINCT mmsi) AS mmsi_count, violation AS top_violation,
       quantile_disc(if({VALID_EVENT_TIME}, epoch_us(ingest_ts) // 1000000 - received_timestamp, NULL), 0.5)
           AS median_lag_seconds
FROM heard LEFT JOIN commonest USING (source_station, ingest_date) LEFT JOIN stations ON station_id = source_station
GROUP BY ALL
"""

VIOLATION_RATES = f"""
WITH scoped AS (
    SELECT mmsi, violations, unnest(['type', 'topic', 'all']) AS grain,
           unnest([source_topic, source_topic, NULL]) AS source_topic, unnest([message_id, NULL, NULL]) AS message_id
    FROM ({TAGGED_RECORDS})),
sized AS (SELECT *, count(*) OVER (PARTITION BY grain, source_topic, message_id) AS records FROM scoped)
SELECT grain, violation, source_topic, message_id, count(*) AS record_count, count(DISTINCT mmsi) AS mmsi_count,
       count(*) / max(records) AS violation_rate
FROM (SELECT *, unnest(list_distinct(string_split(violations, ','))) AS violation FROM sized WHERE violations != '')
GROUP BY ALL
"""

SILENT_HOURS = """
WITH hourly AS (SELECT *, epoch_us(ingest_ts) // 3600000000 AS h FROM ais_records),
active AS (
    SELECT 'topic' AS feed_kind, source_topic AS feed_name, h FROM hourly
    UNION SELECT 'station', source_station, h FROM hourly),
silent AS (
    SELECT feed_kind, feed_name, unnest((SELECT generate_series(min(h), max(h)) FROM hourly)) AS h
    FROM (SELECT DISTINCT feed_kind, feed_name FROM active WHERE feed_name IS NOT NULL)
    EXCEPT SELECT * FROM active)
SELECT feed_kind, feed_name, to_timestamp(min(h) * 3600) AS gap_start, to_timestamp((max(h) + 1) * 3600) AS gap_end,
       count(*) AS silent_hours
FROM (SELECT *, h - row_number() OVER (PARTITION BY feed_kind, feed_name ORDER BY h) AS run FROM silent)
GROUP BY feed_kind, feed_name, run
"""

PROVIDER_PAIRS = f"""
WITH deliveries AS (
    SELECT provider, mmsi, received_timestamp, min(ingest_ts) AS delivered,
           count(*) OVER (PARTITION BY mmsi, received_timestamp) AS suppliers
    FROM ais_records JOIN stations ON station_id = source_station
    WHERE {IS_POSITION_REPORT} AND mmsi IS NOT NULL AND received_timestamp IS NOT NULL
    GROUP BY provider, mmsi, received_timestamp)
SELECT a.provider, other_provider, count(*) AS report_count, count(*) FILTER (a.suppliers = 1) AS exclusive_count,
       count(b.delivered) AS shared_count, count(*) FILTER (a.delivered < b.delivered) AS earlier_count
FROM deliveries a
JOIN (SELECT DISTINCT provider AS other_provider FROM deliveries) ON other_provider != a.provider
LEFT JOIN deliveries b
     ON b.provider = other_provider AND b.mmsi = a.mmsi AND b.received_timestamp = a.received_timestamp
GROUP BY ALL
"""

RECEPTION_RANGES = f"""
WITH ranges AS (
    SELECT station_id, mmsi, {great_circle_km("s.", "r.")} AS km
    FROM (SELECT * FROM ais_records WHERE {VALID_POSITION}) r JOIN stations s ON station_id = source_station
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, mmsi, received_timestamp ORDER BY ingest_ts, seq) = 1)
SELECT station_id, count(*) AS report_count, count(DISTINCT mmsi) AS mmsi_count,
       list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km,
       list(km ORDER BY km)[(95 * count(*) + 99) // 100] AS p95_km, max(km) AS max_km
FROM ranges GROUP BY station_id
"""

CORRECTED_TIMES = """
WITH timed AS (
    SELECT *, epoch_us(ingest_ts) // 1000000 AS t, t // 86400 AS day_number,
           CASE WHEN received_timestamp BETWEEN t - 604800 AND t + 604800 THEN received_timestamp
                WHEN received_timestamp // 1000 BETWEEN t - 604800 AND t + 604800 THEN received_timestamp // 1000
           END AS stated
    FROM ais_records),
wrong AS (
    SELECT source_station, day_number, quantile_disc(t - stated, [0.25, 0.5, 0.75]) AS lags
    FROM timed GROUP BY source_station, day_number
    HAVING count(stated) >= 10 AND abs(lags[2]) >= 30 AND lags[3] - lags[1] <= 5),
shifted AS (
    SELECT *, stated + coalesce(lags[2], 0) AS corrected, corrected <= t + 30 AS believed
    FROM timed LEFT JOIN wrong USING (source_station, day_number))
SELECT seq, source_station, received_timestamp, to_timestamp(if(believed, corrected, t)) AS event_ts,
       CASE WHEN believed IS NOT true THEN 'ARRIVAL' WHEN lags IS NOT NULL THEN 'SHIFTED'
            WHEN stated != received_timestamp THEN 'MILLISECONDS' ELSE 'STATION' END AS time_source
FROM shifted
"""

SOLE_COVERAGE = f"""
WITH sightings AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi, received_timestamp) AS report_stations,
           count(DISTINCT source_station) OVER (PARTITION BY mmsi, received_timestamp // 3600) AS hour_stations
    FROM (SELECT DISTINCT source_station, mmsi, received_timestamp
          FROM ais_records WHERE {VALID_POSITION} AND source_station IS NOT NULL))
SELECT source_station, provider, count(*) AS report_count, count(*) FILTER (report_stations = 1) AS sole_reports,
       count(DISTINCT (mmsi, received_timestamp // 3600)) FILTER (hour_stations = 1) AS sole_vessel_hours
FROM sightings LEFT JOIN stations ON station_id = source_station
GROUP BY ALL
"""

LATE_RECORDS = f"""
WITH timed AS (
    SELECT source_topic, received_timestamp, epoch_us(ingest_ts) // 1000000 AS arrival
    FROM ais_records WHERE source_topic IS NOT NULL AND {VALID_EVENT_TIME}),
trailing_by AS (
    SELECT source_topic, max(least(received_timestamp, arrival)) OVER w - received_timestamp AS behind
    FROM timed
    WINDOW w AS (PARTITION BY source_topic ORDER BY arrival // 60 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source_topic, delay_seconds, count(*) FILTER (behind > delay_seconds) AS late_count, count(*) AS record_count,
       late_count / record_count AS late_share
FROM (SELECT *, unnest([30, 600, 3600, 21600, 86400]) AS delay_seconds FROM trailing_by)
GROUP BY source_topic, delay_seconds
"""
