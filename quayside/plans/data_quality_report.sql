-- Counts of staging defects, one row per metric.
SELECT 'rows' AS metric, count(*) AS value FROM positions
UNION ALL SELECT 'ghost_pings', count(*) FROM positions
    WHERE mmsi IS NULL OR lat IS NULL OR lon IS NULL
UNION ALL SELECT 'duplicate_pings', count(*) FROM positions p
    WHERE mmsi IS NOT NULL AND ts IS NOT NULL
      AND EXISTS (SELECT 1 FROM positions q
                  WHERE q.mmsi = p.mmsi AND q.ts = p.ts AND q.ingest_seq > p.ingest_seq)
UNION ALL SELECT 'null_time', count(*) FROM positions WHERE ts IS NULL
UNION ALL SELECT 'excluded_vessel_rows', count(*) FROM positions p
    WHERE EXISTS (SELECT 1 FROM excluded_vessels e WHERE e.mmsi = TRY_CAST(trim(p.mmsi) AS BIGINT))
UNION ALL SELECT 'unknown_zone_rows', count(*) FROM positions p
    WHERE zone IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terminals t WHERE t.zone = p.zone)
