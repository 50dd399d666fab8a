-- Open calls of vessels whose last track ping up to 2026-03-01 00:00 is within 24 hours.
WITH heard AS (
    SELECT mmsi, max(ts) AS last_ping_ts FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
      AND ts <= TIMESTAMP '2026-03-01 00:00:00'
    GROUP BY mmsi)
SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts, h.last_ping_ts,
       ((date_diff('second', c.arrival_ts, TIMESTAMP '2026-03-01 00:00:00') + 18) // 36) / 100.0 AS hours
FROM port_calls c
JOIN heard h ON h.mmsi = c.mmsi
LEFT JOIN vessels v ON v.mmsi = c.mmsi
LEFT JOIN terminals t ON t.zone = c.zone
WHERE c.departure_ts IS NULL
  AND h.last_ping_ts > TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 24 HOUR
