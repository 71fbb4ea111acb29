"""DuckDB SQL equivalents of the hourly table queries in ``storage``."""

_PARTITIONED_RECORDS = """
SELECT *, strftime(filed, 'year=%Y/month=%m/day=%d/hour=%H') AS hour_path
FROM (SELECT *, make_timestamp(CASE WHEN received_timestamp BETWEEN -62135596800 AND 253402300799
                                    THEN received_timestamp * 1000000 ELSE epoch_us(ingest_ts) END) AS filed
      FROM ais_records)
"""

RECORD_PARTITIONS = f"SELECT seq, hour_path, mmsi, message_id, received_timestamp FROM ({_PARTITIONED_RECORDS})"

HOURS_IN_RANGE = f"""
SELECT hour_path, source_topic, count(*) AS record_count, count(DISTINCT mmsi) AS mmsi_count
FROM ({_PARTITIONED_RECORDS})
WHERE filed >= TIMESTAMP '2025-12-25 21:30:00' AND filed < TIMESTAMP '2025-12-26 04:15:00'
GROUP BY ALL
"""

HOUR_TIERS = f"""
SELECT hour_path, if(filed < TIMESTAMP '2025-12-26', 'archive', 'live') AS tier, count(*) AS record_count
FROM ({_PARTITIONED_RECORDS})
GROUP BY ALL
"""
