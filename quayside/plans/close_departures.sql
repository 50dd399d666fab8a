-- Open calls closed at the vessel's last ping in the zone that precedes open water.
WITH track AS (
    SELECT ingest_seq, mmsi, ship_name, zone, lat, lon, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY mmsi, ts ORDER BY ingest_seq DESC) AS copy_rank
        FROM positions
        WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL)
    WHERE copy_rank = 1),
last_seen AS (
    SELECT p.mmsi, p.zone, max(p.ts) AS last_seen
    FROM track p
    WHERE p.zone IS NOT NULL AND p.zone <> 'FUORI_PORTO'
      AND EXISTS (SELECT 1 FROM track s
                  WHERE s.mmsi = p.mmsi AND s.zone = 'FUORI_PORTO' AND s.ts > p.ts)
    GROUP BY p.mmsi, p.zone)
SELECT c.call_id, c.mmsi, c.zone, c.arrival_ts,
       coalesce(c.departure_ts, CASE WHEN l.last_seen > c.arrival_ts THEN l.last_seen END) AS departure_ts,
       c.processed_at
FROM port_calls c LEFT JOIN last_seen l ON l.mmsi = c.mmsi AND l.zone = c.zone
