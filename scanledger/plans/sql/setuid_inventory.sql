WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest))
SELECT DISTINCT hostname, name, permissions_num, user_id, user_name, size_bytes,
  (CASE WHEN regexp_full_match(permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(permissions_num, 12, '0'), 9, 1) AS INTEGER) & 4)) END) <> 0 AS setuid, (CASE WHEN regexp_full_match(permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(permissions_num, 12, '0'), 9, 1) AS INTEGER) & 2)) END) <> 0 AS setgid
FROM li WHERE type = 'f' AND (CASE WHEN regexp_full_match(permissions_num, '[0-7]+') THEN ((CAST(substr(lpad(permissions_num, 12, '0'), 9, 1) AS INTEGER) & 6)) END) <> 0
