-- Cleaned pings after 2026-04-30 00:00 and their distinct vessels.
WITH cleaned AS (
    SELECT * FROM positions p
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND (ts IS NULL OR NOT EXISTS (
          SELECT 1 FROM positions q
          WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq
            AND q.lat IS NOT NULL AND q.lon IS NOT NULL)))
SELECT count(*) AS pings, count(DISTINCT mmsi) AS vessels
FROM cleaned
WHERE ts > TIMESTAMP '2026-05-01 00:00:00' - INTERVAL 24 HOUR
