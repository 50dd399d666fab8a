-- Every terminal call at the warehouse clock 2026-03-01 00:00, 48-hour overstay flag.
SELECT c.mmsi, v.ship_name, t.terminal, c.arrival_ts, c.departure_ts,
       date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) AS dwell_seconds,
       date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) / 3600.0 AS hours,
       date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) > 48 * 3600 AS overstay,
       CASE WHEN c.departure_ts IS NULL THEN 'IN PORTO' ELSE 'PARTITA' END AS status
FROM port_calls c
LEFT JOIN vessels v ON v.mmsi = c.mmsi
LEFT JOIN terminals t ON t.zone = c.zone
WHERE c.zone IS DISTINCT FROM 'FUORI_PORTO'
