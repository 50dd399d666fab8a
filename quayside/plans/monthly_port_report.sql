-- The time between two pings in a zone is cut at the start of the second one's month.
WITH track AS (
    SELECT mmsi, ts, zone FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts >= '2026-01-01' AND ts < '2026-05-01'
      AND NOT EXISTS (SELECT 1 FROM excluded_vessels e WHERE e.mmsi = TRY_CAST(trim(positions.mmsi) AS BIGINT))
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) = 1),
linked AS (
    SELECT *, lag(ts) OVER w AS before, lag(zone) OVER w AS zone_before
    FROM track WINDOW w AS (PARTITION BY mmsi ORDER BY ts)),
marked AS (
    SELECT *, max(CASE WHEN zone = 'FUORI_PORTO' AND (zone_before IS DISTINCT FROM zone OR ts > before + INTERVAL 24 HOUR)
                       THEN ts END) OVER (PARTITION BY mmsi ORDER BY ts) AS queue_start
    FROM linked),
queued AS (
    SELECT mmsi, zone, queue_start, ts AS arrival_ts, date_diff('second', queue_start, ts) AS queue_seconds
    FROM marked
    WHERE zone <> 'FUORI_PORTO' AND zone_before = 'FUORI_PORTO' AND ts <= before + INTERVAL 24 HOUR),
present AS (
    SELECT mmsi, zone, before AS a, ts AS b, date_trunc('month', ts) AS m FROM linked
    WHERE zone = zone_before AND ts <= before + INTERVAL 24 HOUR),
hours AS (
    SELECT month, zone, sum(seconds) / 3600 AS vessel_hours FROM (
        SELECT strftime(b, '%Y-%m') AS month, zone, date_diff('second', greatest(a, m), b) AS seconds FROM present
        UNION ALL SELECT strftime(a, '%Y-%m'), zone, date_diff('second', a, m) FROM present WHERE a < m)
    GROUP BY ALL),
months AS (
    SELECT strftime(ts, '%Y-%m') AS month, zone, count(*) FILTER (zone IS DISTINCT FROM zone_before) AS arrivals,
           count(DISTINCT mmsi) AS vessels, any_value(24 * day(last_day(ts))) AS month_hours
    FROM linked WHERE zone <> 'FUORI_PORTO' GROUP BY ALL),
queues AS (
    SELECT strftime(arrival_ts, '%Y-%m') AS month, zone, avg(queue_seconds / 3600) AS queue_hours FROM queued GROUP BY ALL)
SELECT month, zone, arrivals, vessels, coalesce(vessel_hours, 0) AS vessel_hours, berths,
       CASE WHEN berths > 0 THEN coalesce(vessel_hours, 0) / (berths * month_hours) END AS berth_use, queue_hours
FROM months LEFT JOIN hours USING (month, zone) LEFT JOIN queues USING (month, zone) LEFT JOIN berth_capacity USING (zone)
