WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
), li AS (SELECT i.* FROM fs_index i WHERE i.scan_uuid IN (SELECT scan_uuid FROM latest)),
d AS (SELECT DISTINCT hostname, user_id, user_name, name, size_bytes, inode_number FROM li WHERE type = 'f'),
b AS (SELECT hostname, user_id, sum(size_bytes) AS bytes FROM (SELECT DISTINCT hostname, user_id, name, size_bytes, inode_number FROM d) GROUP BY ALL)
SELECT hostname, user_id, min(user_name) AS user_name, count(DISTINCT name) AS files, any_value(b.bytes) AS bytes
FROM d JOIN b USING (hostname, user_id) GROUP BY hostname, user_id
