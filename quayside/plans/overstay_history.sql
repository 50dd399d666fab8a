-- Calls above 72 hours, departed or not.
WITH rounded AS (
    SELECT c.call_id, c.mmsi, v.ship_name, t.terminal, c.arrival_ts, c.departure_ts,
           ((date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) + 18) // 36) / 100.0 AS hours,
           date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) > 72 * 3600 AS overstay
    FROM port_calls c
    LEFT JOIN vessels v ON v.mmsi = c.mmsi
    LEFT JOIN terminals t ON t.zone = c.zone)
SELECT call_id, ship_name, terminal, arrival_ts, departure_ts, hours
FROM rounded WHERE overstay
