-- Arrivals straight from another terminal zone, per ordered pair of zones.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1),
seq AS (
    SELECT mmsi, ts, zone, lag(zone) OVER (PARTITION BY mmsi ORDER BY ts) AS previous_zone
    FROM track)
SELECT previous_zone AS from_zone, zone AS to_zone, count(*) AS transfers,
       count(DISTINCT mmsi) AS vessels
FROM seq
WHERE zone IS NOT NULL AND zone <> 'FUORI_PORTO'
  AND previous_zone IS NOT NULL AND previous_zone <> 'FUORI_PORTO'
  AND zone <> previous_zone
GROUP BY 1, 2
