-- Vessels in port per terminal, the total and the share in percent (half up).
WITH in_port AS (
    SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts,
           date_diff('second', c.arrival_ts, TIMESTAMP '2026-03-01 00:00:00') AS elapsed_seconds
    FROM port_calls c
    JOIN vessels v ON v.mmsi = c.mmsi
    JOIN terminals t ON t.zone = c.zone
    WHERE c.departure_ts IS NULL AND c.zone <> 'FUORI_PORTO'),
per AS (SELECT terminal, count(*) AS vessels FROM in_port GROUP BY terminal)
SELECT terminal, vessels, (SELECT count(*) FROM in_port) AS total_vessels,
       ((2 * 10000 * vessels + (SELECT count(*) FROM in_port))
         // (2 * (SELECT count(*) FROM in_port))) / 100.0 AS share_pct
FROM per
