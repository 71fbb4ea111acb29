"""DuckDB reference SQL for anomaly scores, the only result in ``models`` fully determined by its input data."""

from wakeline.plans.vessels_sql import FIXES

ANOMALY_SCORES = f"""
WITH behaving AS (
    SELECT *, floor(latitude * 8) AS y, floor(longitude * 8) AS x,
           event_ts < TIMESTAMPTZ '2025-12-27 00:00:00+00' AS past,
           if(sog < 0.5, [], [least(floor(sog / 5), 4), floor(cog / 45)]) AS behaviour
    FROM ({FIXES}) WHERE sog IS NOT NULL AND cog IS NOT NULL),
habits AS (SELECT y, x, behaviour, count(DISTINCT mmsi) AS vessels FROM behaving WHERE past GROUP BY ALL),
cells AS (SELECT y, x, CAST(sum(vessels) AS BIGINT) AS total FROM habits GROUP BY ALL)
SELECT mmsi, event_ts, coalesce(vessels, 0) AS behaviour_support, coalesce(total, 0) AS cell_support,
       ln((cell_support + 41) / (behaviour_support + 1)) AS anomaly_score
FROM behaving LEFT JOIN habits USING (y, x, behaviour) LEFT JOIN cells USING (y, x)
WHERE NOT past
"""
