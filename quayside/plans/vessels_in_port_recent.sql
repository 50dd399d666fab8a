-- Open calls that began after 2026-02-28 00:00, any zone.
SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts,
       ((date_diff('second', c.arrival_ts, TIMESTAMP '2026-03-01 00:00:00') + 18) // 36) / 100.0 AS hours
FROM port_calls c
LEFT JOIN vessels v ON v.mmsi = c.mmsi
LEFT JOIN terminals t ON t.zone = c.zone
WHERE c.departure_ts IS NULL
  AND c.arrival_ts > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR
