WITH ranked AS (
  SELECT hostname, id, scan_uuid, row_number() OVER (PARTITION BY hostname ORDER BY id DESC) AS rk
  FROM fs_scan_history
),
pairs AS (
  SELECT c.hostname, coalesce(p.scan_uuid, c.scan_uuid) AS previous_scan_uuid, c.scan_uuid
  FROM ranked c LEFT JOIN ranked p ON p.hostname = c.hostname AND p.rk = 2
  WHERE c.rk = 1
),
scans AS (SELECT DISTINCT hostname, s FROM (SELECT hostname, previous_scan_uuid AS s FROM pairs UNION ALL SELECT hostname, scan_uuid FROM pairs)),
g AS (SELECT x.hostname, c.name, c.checksum, count(*) AS n FROM fs_checksum c JOIN scans x ON c.scan_uuid = x.s GROUP BY ALL)
SELECT DISTINCT hostname, name FROM g WHERE n = 1
