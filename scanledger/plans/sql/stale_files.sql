WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
),
f AS (SELECT i.hostname, i.name, max(i.last_access_time) AS a, max(i.size_bytes) AS size_bytes, any_value(l.scan_time_start) AS s
  FROM fs_index i JOIN latest l USING (scan_uuid) WHERE i.type = 'f' GROUP BY i.hostname, i.name)
SELECT hostname, name, a AS last_access_time, size_bytes FROM f WHERE a < s - INTERVAL 365 DAY
