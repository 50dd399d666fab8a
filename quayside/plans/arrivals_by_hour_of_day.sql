-- Arrivals by hour of day and terminal zone.
SELECT CAST(hour(arrival_ts) AS INTEGER) AS hour, zone, count(*) AS arrivals
FROM port_calls WHERE zone IS DISTINCT FROM 'FUORI_PORTO'
GROUP BY 1, 2
