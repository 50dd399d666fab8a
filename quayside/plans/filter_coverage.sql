-- Feed rows whose position lies inside some coverage box, edges included.
WITH msg AS (
    SELECT ingest_seq, received_at, payload,
           CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM ais_feed),
parsed AS (
    SELECT ingest_seq, received_at, payload,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           json_extract_string(j, '$.MessageType') AS message_type,
           json_extract_string(j, '$.MetaData.MMSI') AS mmsi,
           CASE WHEN json_exists(j, '$.MetaData.ShipName')
                THEN json_extract_string(j, '$.MetaData.ShipName') ELSE 'Sconosciuta' END AS ship_name,
           CASE WHEN json_type(j, '$.MetaData.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(j, '$.MetaData.latitude') AS DOUBLE) END AS latitude,
           CASE WHEN json_type(j, '$.MetaData.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(j, '$.MetaData.longitude') AS DOUBLE) END AS longitude,
           json_extract_string(j, '$.MetaData.latitude') AS latitude_text,
           json_extract_string(j, '$.MetaData.longitude') AS longitude_text,
           json_extract_string(j, '$.MetaData.time_utc') AS time_utc
    FROM msg)
SELECT ingest_seq, latitude, longitude FROM parsed p
WHERE is_object AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND EXISTS (SELECT 1 FROM geofences g
              WHERE g.kind = 'coverage' AND p.latitude BETWEEN g.lat_min AND g.lat_max
                AND p.longitude BETWEEN g.lon_min AND g.lon_max)
