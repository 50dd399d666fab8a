WITH track AS (
    SELECT * FROM positions
    WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) = 1)
SELECT strftime(ts, '%Y-%m') AS month, floor(lat * 1000)::BIGINT AS lat_cell,
       floor(lon * 1000)::BIGINT AS lon_cell, count(DISTINCT (mmsi, date_trunc('hour', ts))) AS vessel_hours,
       count(DISTINCT mmsi) AS vessels, count(*) AS pings
FROM track GROUP BY ALL
