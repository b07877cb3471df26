WITH ranked AS (
  SELECT hostname, id, scan_uuid, row_number() OVER (PARTITION BY hostname ORDER BY id DESC) AS rk
  FROM fs_scan_history
),
pairs AS (
  SELECT c.hostname, coalesce(p.scan_uuid, c.scan_uuid) AS previous_scan_uuid, c.scan_uuid
  FROM ranked c LEFT JOIN ranked p ON p.hostname = c.hostname AND p.rk = 2
  WHERE c.rk = 1 AND p.scan_uuid IS NOT NULL
),
cur AS (SELECT p.hostname, p.previous_scan_uuid, p.scan_uuid, i.name, max(i.permissions_num) AS permissions_num
  FROM fs_index i JOIN pairs p ON i.scan_uuid = p.scan_uuid WHERE i.type = 'f' AND (CASE WHEN regexp_full_match(i.permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(i.permissions_num, 12, '0'), 9, 1) AS INTEGER) & 6)) END) <> 0 GROUP BY ALL),
prev AS (SELECT p.hostname, i.name, bool_or(coalesce((CASE WHEN regexp_full_match(i.permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(i.permissions_num, 12, '0'), 9, 1) AS INTEGER) & 6)) END) <> 0, false)) AS special
  FROM fs_index i JOIN pairs p ON i.scan_uuid = p.previous_scan_uuid GROUP BY ALL),
x AS (SELECT cur.*, prev.special, prev.name IS NOT NULL AS existed,
  EXISTS (SELECT 1 FROM fs_checksum c WHERE c.scan_uuid = cur.scan_uuid AND c.name = cur.name
     AND c.checksum NOT IN (SELECT d.checksum FROM fs_checksum d WHERE d.scan_uuid = cur.previous_scan_uuid AND d.name = cur.name)) AS content
  FROM cur LEFT JOIN prev USING (hostname, name))
SELECT hostname, name, permissions_num, CASE WHEN NOT existed THEN 'new' WHEN NOT special THEN 'mode' ELSE 'content' END AS reason
FROM x WHERE NOT existed OR NOT special OR content
