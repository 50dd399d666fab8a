-- Every day from the first arrival to the last departure (or arrival) of the fact.
WITH span AS (
    SELECT min(CAST(arrival_ts AS DATE)) AS first_day,
           max(CAST(coalesce(departure_ts, arrival_ts) AS DATE)) AS last_day
    FROM port_calls),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM span, generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                               INTERVAL 1 DAY) AS g(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, rpad(dayname(date), 9, ' ') AS day_name,
       isodow(date) >= 6 AS is_weekend
FROM days
