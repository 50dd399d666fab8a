-- Staging rows of March 2026.
SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts
FROM positions
WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00'
