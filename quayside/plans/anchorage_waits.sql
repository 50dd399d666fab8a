-- Finished open-water runs with hours rounded half up.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1),
seq AS (
    SELECT mmsi, ts, zone,
           lag(zone) OVER (PARTITION BY mmsi ORDER BY ts) AS previous_zone,
           lag(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS previous_ts
    FROM track),
changes AS (
    SELECT mmsi, ts, zone FROM seq
    WHERE previous_ts IS NULL OR zone IS DISTINCT FROM previous_zone),
runs AS (
    SELECT mmsi, zone, ts AS start_ts,
           lead(ts) OVER (PARTITION BY mmsi ORDER BY ts) AS end_ts,
           lead(zone) OVER (PARTITION BY mmsi ORDER BY ts) AS next_zone
    FROM changes),
waits AS (
    SELECT r.mmsi, v.ship_name, r.start_ts AS wait_start, r.end_ts AS wait_end, r.next_zone,
           date_diff('second', r.start_ts, r.end_ts) AS secs
    FROM runs r LEFT JOIN vessels v ON v.mmsi = r.mmsi
    WHERE r.zone = 'FUORI_PORTO' AND r.end_ts IS NOT NULL)
SELECT mmsi, ship_name, wait_start, wait_end, ((secs + 18) // 36) / 100.0 AS hours FROM waits
