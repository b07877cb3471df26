WITH pairs AS (
  SELECT hostname, id, previous_scan_uuid, scan_uuid FROM (
    SELECT hostname, id, scan_uuid, lag(scan_uuid) OVER (PARTITION BY hostname ORDER BY id) AS previous_scan_uuid
    FROM fs_scan_history) WHERE previous_scan_uuid IS NOT NULL
),
sides AS (
  SELECT hostname, previous_scan_uuid, scan_uuid, previous_scan_uuid AS s, 'old' AS side FROM pairs
  UNION ALL SELECT hostname, previous_scan_uuid, scan_uuid, scan_uuid AS s, 'new' AS side FROM pairs
),
cls AS (
  SELECT x.hostname, x.previous_scan_uuid, x.scan_uuid, c.name,
         max(CASE WHEN side = 'old' THEN c.checksum END) AS old_checksum,
         max(CASE WHEN side = 'new' THEN c.checksum END) AS new_checksum,
         count(DISTINCT CASE WHEN side = 'old' THEN c.checksum END) AS old_n,
         count(DISTINCT CASE WHEN side = 'new' THEN c.checksum END) AS new_n
  FROM fs_checksum c JOIN sides x ON c.scan_uuid = x.s
  GROUP BY ALL
),
detail AS (
  SELECT *, CASE WHEN old_checksum IS NULL THEN 'added' WHEN new_checksum IS NULL THEN 'removed'
                 WHEN old_checksum <> new_checksum THEN 'modified' ELSE 'unchanged' END AS change
  FROM cls
),
r AS (SELECT hostname, previous_scan_uuid, scan_uuid, name, old_checksum AS checksum FROM detail WHERE change = 'removed'),
a AS (SELECT hostname, previous_scan_uuid, scan_uuid, name, new_checksum AS checksum FROM detail WHERE change = 'added'),
r1 AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY scan_uuid, previous_scan_uuid, checksum) = 1),
a1 AS (SELECT * FROM a QUALIFY count(*) OVER (PARTITION BY scan_uuid, previous_scan_uuid, checksum) = 1)
SELECT r1.hostname, r1.previous_scan_uuid, r1.scan_uuid, r1.name AS old_name, a1.name AS new_name, r1.checksum
FROM r1 JOIN a1 USING (scan_uuid, previous_scan_uuid, checksum) WHERE r1.checksum <> 'd41d8cd98f00b204e9800998ecf8427e'
