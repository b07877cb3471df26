WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
)
SELECT i.hostname, i.name, max(i.last_modification_time) AS last_modification_time, min(i.permissions_num) AS permissions_num
FROM fs_index i JOIN latest l USING (scan_uuid)
WHERE i.type = 'f' AND (i.name LIKE '/bin/%' OR i.name LIKE '/sbin/%' OR i.name LIKE '/usr/bin/%' OR i.name LIKE '/usr/sbin/%' OR i.name LIKE '/usr/lib/%' OR i.name LIKE '/etc/%') AND i.last_modification_time IS NOT NULL
  AND i.last_modification_time <= l.scan_time_start AND i.last_modification_time > l.scan_time_start - INTERVAL 7 DAY
GROUP BY i.hostname, i.name
