-- Stored vessels plus unseen ones with the name of their earliest cleaned row.
WITH cleaned AS (
    SELECT * FROM positions p
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND (ts IS NULL OR NOT EXISTS (
          SELECT 1 FROM positions q
          WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq
            AND q.lat IS NOT NULL AND q.lon IS NOT NULL)))
SELECT mmsi, ship_name, inserted_at FROM vessels
UNION ALL
SELECT mmsi, ship_name, TIMESTAMP '2026-05-01 00:00:00' AS inserted_at FROM (
    SELECT mmsi, ship_name,
           row_number() OVER (PARTITION BY mmsi ORDER BY ts IS NULL, ts, ingest_seq) AS r
    FROM cleaned) f
WHERE r = 1 AND NOT EXISTS (SELECT 1 FROM vessels v WHERE v.mmsi = f.mmsi)
