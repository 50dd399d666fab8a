-- Name on each vessel's latest cleaned row; rows without a time rank latest.
WITH cleaned AS (
    SELECT * FROM positions p
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND (ts IS NULL OR NOT EXISTS (
          SELECT 1 FROM positions q
          WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq
            AND q.lat IS NOT NULL AND q.lon IS NOT NULL)))
SELECT mmsi, ship_name FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC NULLS FIRST,
                                                          ingest_seq DESC) AS r
    FROM cleaned)
WHERE r = 1
