-- Every queued arrival is compared with all others of its zone.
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
    WHERE zone <> 'FUORI_PORTO' AND zone_before = 'FUORI_PORTO' AND ts <= before + INTERVAL 24 HOUR)
SELECT a.*, count(*) FILTER (b.queue_start < a.queue_start AND b.arrival_ts > a.queue_start) AS ahead,
       count(*) FILTER (b.queue_start < a.queue_start AND b.arrival_ts > a.arrival_ts) AS overtook,
       count(*) FILTER (b.queue_start > a.queue_start AND b.arrival_ts < a.arrival_ts) AS overtaken_by
FROM queued a JOIN queued b USING (zone) GROUP BY ALL
