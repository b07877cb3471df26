WITH ranked AS (
  SELECT hostname, id, scan_uuid, row_number() OVER (PARTITION BY hostname ORDER BY id DESC) AS rk
  FROM fs_scan_history
),
pairs AS (
  SELECT c.hostname, coalesce(p.scan_uuid, c.scan_uuid) AS previous_scan_uuid, c.scan_uuid
  FROM ranked c LEFT JOIN ranked p ON p.hostname = c.hostname AND p.rk = 2
  WHERE c.rk = 1 AND p.scan_uuid IS NOT NULL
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
)
SELECT hostname, name, change, old_checksum, new_checksum FROM detail WHERE change <> 'unchanged'
