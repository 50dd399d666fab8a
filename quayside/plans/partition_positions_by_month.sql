-- Every staging row with the calendar month of its time.
SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts, strftime(ts, '%Y-%m') AS month
FROM positions
