-- Stored terminals plus seed rows whose zone is not stored yet.
SELECT zone, terminal, city FROM terminals
UNION ALL
SELECT s.zone, s.terminal, s.city
FROM (VALUES ('MOLO_EST', 'Molo Est', 'Porto Nuovo'),
             ('FUORI_PORTO', 'In transito o in rada', 'N/A'),
             ('PONTILE_NUOVO', 'Pontile Nuovo', 'Porto Nuovo')) AS s(zone, terminal, city)
WHERE NOT EXISTS (SELECT 1 FROM terminals t WHERE t.zone = s.zone)
