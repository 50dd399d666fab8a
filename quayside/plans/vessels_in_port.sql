-- Open terminal calls of known vessels at known terminals, at 2026-03-01 00:00.
WITH in_port AS (
    SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts,
           date_diff('second', c.arrival_ts, TIMESTAMP '2026-03-01 00:00:00') AS elapsed_seconds
    FROM port_calls c
    JOIN vessels v ON v.mmsi = c.mmsi
    JOIN terminals t ON t.zone = c.zone
    WHERE c.departure_ts IS NULL AND c.zone <> 'FUORI_PORTO')
SELECT mmsi, ship_name, terminal, arrival_ts, elapsed_seconds, elapsed_seconds / 3600.0 AS hours
FROM in_port
