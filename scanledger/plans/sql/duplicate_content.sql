WITH latest AS (
  SELECT h.hostname, h.scan_uuid, h.id, h.scan_time_start FROM fs_scan_history h
  JOIN (SELECT hostname, max(id) AS id FROM fs_scan_history GROUP BY hostname) m USING (hostname, id)
),
c AS (SELECT DISTINCT hostname, scan_uuid, name, checksum FROM fs_checksum WHERE scan_uuid IN (SELECT scan_uuid FROM latest) AND checksum <> 'd41d8cd98f00b204e9800998ecf8427e'),
s AS (SELECT scan_uuid, name, max(size_bytes) AS size_bytes FROM fs_index WHERE scan_uuid IN (SELECT scan_uuid FROM latest) GROUP BY ALL),
g AS (SELECT c.hostname, c.checksum, count(*) AS copies, max(s.size_bytes) AS size_bytes, min(c.name) AS first_name
  FROM c LEFT JOIN s USING (scan_uuid, name) GROUP BY ALL HAVING count(*) >= 2)
SELECT hostname, checksum, copies, size_bytes, size_bytes * (copies - 1) AS wasted_bytes, first_name FROM g
