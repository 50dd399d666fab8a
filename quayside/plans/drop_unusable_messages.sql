-- Feed rows with a non-zero integer vessel id and non-zero coordinates.
WITH msg AS (
    SELECT ingest_seq, received_at, payload,
           CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
    FROM ais_feed),
parsed AS (
    SELECT ingest_seq, received_at, payload,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           json_extract_string(j, '$.MessageType') AS message_type,
           CASE WHEN json_type(j, '$.MetaData.MMSI') <> 'VARCHAR'
                  OR regexp_full_match(json_extract_string(j, '$.MetaData.MMSI'), '[0-9]+')
                THEN json_extract_string(j, '$.MetaData.MMSI') END AS mmsi,
           CASE WHEN json_exists(j, '$.MetaData.ShipName')
                THEN json_extract_string(j, '$.MetaData.ShipName') ELSE 'Sconosciuta' END AS ship_name,
           CASE WHEN json_type(j, '$.MetaData.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(j, '$.MetaData.latitude') AS DOUBLE) END AS latitude,
           CASE WHEN json_type(j, '$.MetaData.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(j, '$.MetaData.longitude') AS DOUBLE) END AS longitude,
           json_extract_string(j, '$.MetaData.latitude') AS latitude_text,
           json_extract_string(j, '$.MetaData.longitude') AS longitude_text,
           json_extract_string(j, '$.MetaData.time_utc') AS time_utc
    FROM msg),
ids AS (
    SELECT *, CASE WHEN regexp_full_match(mmsi, '-?[0-9]+') THEN TRY_CAST(mmsi AS BIGINT) END AS mmsi_id
    FROM parsed WHERE is_object)
SELECT ingest_seq, mmsi_id AS mmsi, latitude, longitude FROM ids
WHERE mmsi_id IS NOT NULL AND mmsi_id <> 0 AND latitude IS NOT NULL AND latitude <> 0
  AND longitude IS NOT NULL AND longitude <> 0
