-- Vessels in port per terminal zone at each hour start where the count changes,
-- counting calls with arrival <= hour < departure (2026-03-01 00:00 while open).
WITH terminal AS (
    SELECT zone, arrival_ts,
           coalesce(departure_ts, TIMESTAMP '2026-03-01 00:00:00') AS end_ts
    FROM port_calls
    WHERE zone IS DISTINCT FROM 'FUORI_PORTO'
      AND coalesce(departure_ts, TIMESTAMP '2026-03-01 00:00:00') > arrival_ts),
hours AS (
    SELECT DISTINCT zone, CASE WHEN date_trunc('hour', arrival_ts) = arrival_ts THEN arrival_ts
                               ELSE date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR END AS h
    FROM terminal
    UNION
    SELECT DISTINCT zone, CASE WHEN date_trunc('hour', end_ts) = end_ts THEN end_ts
                               ELSE date_trunc('hour', end_ts) + INTERVAL 1 HOUR END
    FROM terminal)
SELECT * FROM (
    SELECT h.zone, h.h AS hour_start,
           (SELECT count(*) FROM terminal c
            WHERE c.zone = h.zone AND c.arrival_ts <= h.h AND h.h < c.end_ts) AS vessels_in_port
    FROM hours h)
QUALIFY vessels_in_port <> coalesce(lag(vessels_in_port) OVER (PARTITION BY zone ORDER BY hour_start), 0)
