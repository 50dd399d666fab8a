-- Terminal pings with a later open-water ping of the same vessel.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1)
SELECT p.mmsi, p.zone, p.ts
FROM track p
WHERE p.zone IS NOT NULL AND p.zone <> 'FUORI_PORTO'
  AND EXISTS (SELECT 1 FROM track s
              WHERE s.mmsi = p.mmsi AND s.zone = 'FUORI_PORTO' AND s.ts > p.ts)
