-- Stored terminals plus observed zones missing from them, named by their code.
WITH cleaned AS (
    SELECT * FROM positions p
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND (ts IS NULL OR NOT EXISTS (
          SELECT 1 FROM positions q
          WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq
            AND q.lat IS NOT NULL AND q.lon IS NOT NULL)))
SELECT zone, terminal, city FROM terminals
UNION ALL
SELECT z.zone, z.zone AS terminal, 'Da definire' AS city
FROM (SELECT DISTINCT zone FROM cleaned WHERE zone IS NOT NULL AND zone <> 'FUORI_PORTO') z
WHERE NOT EXISTS (SELECT 1 FROM terminals t WHERE t.zone = z.zone)
