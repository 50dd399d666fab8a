-- Arrivals per hour and terminal zone.
SELECT date_trunc('hour', arrival_ts) AS bucket_start, zone, count(*) AS arrivals
FROM port_calls WHERE zone IS DISTINCT FROM 'FUORI_PORTO'
GROUP BY 1, 2
