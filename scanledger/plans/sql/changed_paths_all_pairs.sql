WITH pairs AS (
  SELECT hostname, id, previous_scan_uuid, scan_uuid FROM (
    SELECT hostname, id, scan_uuid, lag(scan_uuid) OVER (PARTITION BY hostname ORDER BY id) AS previous_scan_uuid
    FROM fs_scan_history) WHERE previous_scan_uuid IS NOT NULL
),
scans AS (SELECT DISTINCT hostname, previous_scan_uuid, scan_uuid, s FROM (SELECT *, previous_scan_uuid AS s FROM pairs UNION ALL SELECT *, scan_uuid AS s FROM pairs)),
g AS (SELECT x.hostname, x.previous_scan_uuid, x.scan_uuid, c.name, c.checksum, count(*) AS n FROM fs_checksum c JOIN scans x ON c.scan_uuid = x.s GROUP BY ALL)
SELECT DISTINCT hostname, previous_scan_uuid, scan_uuid, name FROM g WHERE n = 1
