-- Staging rows that have a vessel id and both coordinates.
SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts
FROM positions
WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
