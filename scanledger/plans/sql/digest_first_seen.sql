WITH r AS (SELECT c.checksum, c.name, h.id, h.scan_uuid, h.hostname FROM fs_checksum c JOIN fs_scan_history h USING (scan_uuid)),
f AS (SELECT checksum, min(id) AS first_id, max(id) AS last_id FROM r GROUP BY checksum)
SELECT f.checksum, f.first_id, any_value(r.scan_uuid) AS first_scan_uuid, any_value(r.hostname) AS first_hostname,
  min(r.name) AS first_name, f.last_id
FROM f JOIN r ON r.checksum = f.checksum AND r.id = f.first_id GROUP BY f.checksum, f.first_id, f.last_id
