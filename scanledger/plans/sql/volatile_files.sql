SELECT c.hostname, c.name, count(DISTINCT c.scan_uuid) AS scans, count(DISTINCT checksum) AS versions, min(h.id) AS first_id, max(h.id) AS last_id
FROM fs_checksum c JOIN fs_scan_history h USING (scan_uuid) GROUP BY c.hostname, c.name HAVING count(DISTINCT checksum) >= 2
