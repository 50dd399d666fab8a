-- Per zone code over completed terminal calls: distinct vessels, mean hours.
SELECT zone, count(DISTINCT mmsi) AS vessel_count,
       sum(date_diff('second', arrival_ts, departure_ts)) / count(*) / 3600.0 AS mean_hours
FROM port_calls
WHERE departure_ts IS NOT NULL AND zone IS DISTINCT FROM 'FUORI_PORTO'
GROUP BY zone
