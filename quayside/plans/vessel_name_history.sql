WITH track AS (
    SELECT * FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) = 1),
named AS (
    SELECT mmsi, ts, trim(ship_name, ' ') AS name,
           lag(trim(ship_name, ' ')) OVER (PARTITION BY mmsi ORDER BY ts) AS before
    FROM track WHERE trim(ship_name, ' ') NOT IN ('', 'Sconosciuta'))
SELECT mmsi, row_number() OVER w::INT AS version, name AS ship_name, ts AS valid_from,
       lead(ts) OVER w AS valid_to
FROM named WHERE name IS DISTINCT FROM before
WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
