-- The peak of an hour holds at its start or when a call begins within it.
WITH calls AS (
    SELECT zone, arrival_ts AS a, coalesce(departure_ts, TIMESTAMP '2026-03-01') AS b
    FROM port_calls
    WHERE zone IS DISTINCT FROM 'FUORI_PORTO' AND coalesce(departure_ts, TIMESTAMP '2026-03-01') > arrival_ts),
hours AS (
    SELECT DISTINCT zone, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h
    FROM calls),
moments AS (
    SELECT zone, h, h AS t FROM hours
    UNION SELECT zone, date_trunc('hour', a), a FROM calls),
counted AS (
    SELECT m.zone, m.h, m.t, count(*) AS n
    FROM moments m JOIN calls c ON c.zone = m.zone AND c.a <= m.t AND c.b > m.t GROUP BY ALL)
SELECT zone, h AS hour_start, max(n) AS peak_calls, any_value(berths) AS berths,
       CASE WHEN any_value(berths) > 0 THEN max(n) / any_value(berths) END AS load
FROM counted LEFT JOIN berth_capacity USING (zone) GROUP BY zone, h
