-- Duplicate keys, duplicate (mmsi, arrival_ts) pairs and nulls in required columns.
SELECT 'vessels' AS table_name, 'duplicate_key' AS rule, mmsi AS key_value, count(*) AS row_count
FROM vessels WHERE mmsi IS NOT NULL GROUP BY mmsi HAVING count(*) > 1
UNION ALL
SELECT 'vessels', 'null_key', NULL, count(*) FROM vessels WHERE mmsi IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'terminals', 'duplicate_key', zone, count(*)
FROM terminals WHERE zone IS NOT NULL GROUP BY zone HAVING count(*) > 1
UNION ALL
SELECT 'terminals', 'null_key', NULL, count(*) FROM terminals WHERE zone IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'port_calls', 'duplicate_key', CAST(call_id AS VARCHAR), count(*)
FROM port_calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
UNION ALL
SELECT 'port_calls', 'null_key', NULL, count(*) FROM port_calls WHERE call_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'port_calls', 'duplicate_unique', mmsi || '|' || strftime(arrival_ts, '%Y-%m-%d %H:%M:%S'), count(*)
FROM port_calls WHERE mmsi IS NOT NULL AND arrival_ts IS NOT NULL
GROUP BY mmsi, arrival_ts HAVING count(*) > 1
UNION ALL
SELECT 'port_calls', 'null_required', NULL, count(*) FROM port_calls WHERE arrival_ts IS NULL HAVING count(*) > 0
