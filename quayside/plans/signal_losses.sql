WITH track AS (
    SELECT * FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) = 1),
following AS (
    SELECT mmsi, zone, ts AS last_ts, lead(ts) OVER w AS next_ts, lead(zone) OVER w AS next_zone
    FROM track WINDOW w AS (PARTITION BY mmsi ORDER BY ts))
SELECT *, date_diff('second', last_ts, coalesce(next_ts, TIMESTAMP '2026-05-01')) AS silent_seconds
FROM following
WHERE zone <> 'FUORI_PORTO'
  AND coalesce(next_ts, TIMESTAMP '2026-05-01') > last_ts + INTERVAL 24 HOUR
