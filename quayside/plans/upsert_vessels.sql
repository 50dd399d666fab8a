-- Vessels with the name of their latest cleaned row overwriting the stored one.
WITH cleaned AS (
    SELECT * FROM positions p
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND (ts IS NULL OR NOT EXISTS (
          SELECT 1 FROM positions q
          WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq
            AND q.lat IS NOT NULL AND q.lon IS NOT NULL))),
latest AS (
    SELECT mmsi, ship_name FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC NULLS FIRST,
                                                              ingest_seq DESC) AS r
        FROM cleaned)
    WHERE r = 1)
SELECT coalesce(l.mmsi, v.mmsi) AS mmsi,
       CASE WHEN l.mmsi IS NOT NULL THEN l.ship_name ELSE v.ship_name END AS ship_name,
       CASE WHEN v.mmsi IS NOT NULL THEN v.inserted_at ELSE TIMESTAMP '2026-05-01 00:00:00' END AS inserted_at
FROM vessels v FULL OUTER JOIN latest l ON l.mmsi = v.mmsi
