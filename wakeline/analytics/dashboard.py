"""Vessel dashboard query: plain SQL over the two gold tables, usable from any session that can resolve them."""

from pyspark.sql import DataFrame, SparkSession

# Pre-aggregate both tables to one row per vessel and day to keep window partitions small for high-volume vessels.
# As-of join: match each day's last position to the latest static report at or before it on the same day, falling
# back to the last report from an earlier day.
VESSEL_DAYS_SQL = """
WITH days AS (
    SELECT mmsi, floor(unix_seconds(event_ts) / 86400) AS day, count(*) AS position_count,
           max(struct(event_ts, latitude, longitude)) AS last
    FROM IDENTIFIER(:positions) GROUP BY ALL
), reports AS (
    SELECT mmsi, floor(unix_seconds(event_ts) / 86400) AS day,
           struct(event_ts, vessel_name, ship_type, destination) AS report
    FROM IDENTIFIER(:static)
), reported AS (
    SELECT mmsi, day, max(position_count) AS position_count, max(last) AS last, max(report) AS closing,
           max(report) FILTER (WHERE report.event_ts <= last.event_ts) AS same_day
    FROM days FULL JOIN reports USING (mmsi, day) GROUP BY mmsi, day
), described AS (
    SELECT *, coalesce(same_day, lag(closing) IGNORE NULLS OVER (PARTITION BY mmsi ORDER BY day)) AS report
    FROM reported
)
SELECT mmsi, date_from_unix_date(int(day)) AS event_date, position_count, last.event_ts AS last_ts,
       last.latitude, last.longitude, report.vessel_name, report.ship_type, report.destination
FROM described WHERE position_count IS NOT NULL
"""


def summarise_vessel_days(
    spark: SparkSession, positions_table: str, static_table: str
) -> DataFrame:
    """Return the position count, last position and static data as of that position, per vessel and UTC day."""
    return spark.sql(
        VESSEL_DAYS_SQL, {"positions": positions_table, "static": static_table}
    )
