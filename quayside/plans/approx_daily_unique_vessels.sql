-- Exact distinct vessels and pings per day of the track.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1)
SELECT CAST(ts AS DATE) AS day, count(DISTINCT mmsi) AS vessels, count(*) AS pings
FROM track GROUP BY 1
