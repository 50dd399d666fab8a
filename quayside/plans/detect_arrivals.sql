-- Zone changes into a terminal zone (any non-null zone other than open water).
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
    FROM track)
SELECT mmsi, zone, ts AS arrival_ts, previous_zone
FROM seq
WHERE (previous_ts IS NULL OR zone IS DISTINCT FROM previous_zone)
  AND zone IS NOT NULL AND zone <> 'FUORI_PORTO'
