-- Open terminal calls above 48 hours at 2026-03-01 00:00.
SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts,
       date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) / 3600.0 AS hours
FROM port_calls c
LEFT JOIN vessels v ON v.mmsi = c.mmsi
LEFT JOIN terminals t ON t.zone = c.zone
WHERE c.zone IS DISTINCT FROM 'FUORI_PORTO' AND c.departure_ts IS NULL
  AND date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) > 48 * 3600
