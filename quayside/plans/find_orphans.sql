-- Calls whose vessel or zone is missing from its dimension.
SELECT call_id, 'vessel' AS kind, mmsi AS value FROM port_calls c
WHERE mmsi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vessels v WHERE v.mmsi = c.mmsi)
UNION ALL
SELECT call_id, 'zone' AS kind, zone AS value FROM port_calls c
WHERE zone IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terminals t WHERE t.zone = c.zone)
