-- What stays: open months, rows without a time, and the first and last ping of each run of one zone.
WITH track AS (
    SELECT ingest_seq, mmsi, ts, zone FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) = 1),
inner_pings AS (
    SELECT ingest_seq FROM track
    WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
    QUALIFY lag(ts) OVER w IS NOT NULL AND lead(ts) OVER w IS NOT NULL
        AND lag(zone) OVER w IS NOT DISTINCT FROM zone AND lead(zone) OVER w IS NOT DISTINCT FROM zone)
SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM positions
WHERE ts IS NULL OR ts >= '2026-04-01'
   OR ingest_seq IN (SELECT ingest_seq FROM track EXCEPT SELECT ingest_seq FROM inner_pings)
