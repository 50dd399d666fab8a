-- Track pings of two chosen vessels with their 1-based step in time order.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1)
SELECT mmsi, ts, CAST(row_number() OVER (PARTITION BY mmsi ORDER BY ts) AS INTEGER) AS step,
       lat, lon, zone
FROM track
WHERE mmsi IN ('247900001', '247000000')
