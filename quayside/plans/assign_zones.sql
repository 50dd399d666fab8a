-- Zone of each stored position under the current fences: lowest-priority
-- terminal box containing it, else the fallback zone; null without coordinates.
WITH hit AS (
    SELECT p.ingest_seq, arg_min(g.zone, g.priority) AS zone
    FROM positions p JOIN geofences g
      ON g.kind = 'terminal'
     AND CAST(p.lat AS DOUBLE) BETWEEN g.lat_min AND g.lat_max
     AND CAST(p.lon AS DOUBLE) BETWEEN g.lon_min AND g.lon_max
    GROUP BY p.ingest_seq)
SELECT p.ingest_seq,
       CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN NULL
            ELSE coalesce(h.zone, (SELECT min(zone) FROM geofences WHERE kind = 'fallback')) END AS zone,
       p.zone AS previous_zone
FROM positions p LEFT JOIN hit h ON h.ingest_seq = p.ingest_seq
