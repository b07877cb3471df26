WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest)),
d AS (SELECT DISTINCT hostname, name, type, permissions_num, user_id FROM li WHERE type IN ('f', 'd')),
x AS (SELECT hostname, name, permissions_num, user_id,
  coalesce((CASE WHEN regexp_full_match(permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(permissions_num, 12, '0'), 12, 1) AS INTEGER) & 2)) END) <> 0 AND (type = 'f' OR (CASE WHEN regexp_full_match(permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(permissions_num, 12, '0'), 9, 1) AS INTEGER) & 1)) END) = 0), false) AS world_writable,
  NOT EXISTS (SELECT 1 FROM host_accounts a WHERE a.kind = 'user' AND a.hostname = d.hostname AND a.numeric_id = d.user_id) AS unowned
  FROM d)
SELECT * FROM x WHERE world_writable OR unowned
