-- Total, completed and open calls per terminal zone.
SELECT zone, count(*) AS total_calls, count(departure_ts) AS closed_calls,
       count(*) FILTER (WHERE departure_ts IS NULL) AS open_calls
FROM port_calls WHERE zone IS DISTINCT FROM 'FUORI_PORTO'
GROUP BY zone
