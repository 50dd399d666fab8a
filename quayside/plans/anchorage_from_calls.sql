-- Open-water rows of the fact table with their wait in seconds.
SELECT c.mmsi, v.ship_name, c.arrival_ts AS wait_start,
       date_diff('second', c.arrival_ts, coalesce(c.departure_ts, TIMESTAMP '2026-03-01 00:00:00')) AS wait_seconds
FROM port_calls c LEFT JOIN vessels v ON v.mmsi = c.mmsi
WHERE c.zone = 'FUORI_PORTO'
