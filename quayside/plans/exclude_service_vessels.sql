-- Staging rows whose vessel id, read as an integer, is not on the exclusion list.
SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts
FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM excluded_vessels e
                  WHERE e.mmsi = TRY_CAST(trim(p.mmsi) AS BIGINT))
